"""Daily bars from a quote provider called per symbol, spread over Spark tasks.

A provider is any picklable callable ``provider(symbol, start, end)`` that
returns a pandas frame of daily bars indexed by date, with headers such as
``Open, High, Low, Close, Adj Close, Volume`` (possibly under a two-level
header whose first level holds these names). The symbol list is a DataFrame
of any size; it is spread over tasks and each task calls the provider for
its symbols, so fetching scales with the cluster instead of running one call
after another on the driver.

Each symbol yields either its bars or one error row; a failing or empty
symbol never fails the job. ``split_fetch`` separates the two, and
``vendor.require_rows`` fails the run when no symbol returned data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import normalize_name
from marketlake.schemas import BRONZE

Provider = Callable[[str, dt.date, dt.date], pd.DataFrame]

FETCH_SCHEMA = T.StructType(
    [f for f in BRONZE.fields if f.name != "ingestion_timestamp"] + [T.StructField("error", T.StringType())]
)
_PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def provider_frame_to_bars(frame: pd.DataFrame, symbol: str) -> pd.DataFrame:
    """Normalise one provider answer to bronze columns.

    Keeps the first level of a two-level header, turns the date index into a
    ``date`` column, normalises names (``" Adj Close "`` -> ``adj_close``),
    adds the symbol, and maps NaN prices to missing values.
    """
    frame = frame.copy()
    if isinstance(frame.columns, pd.MultiIndex):
        frame.columns = frame.columns.get_level_values(0)
    frame.columns = [normalize_name(str(c)) for c in frame.columns]
    frame = frame.reset_index()
    first = normalize_name(str(frame.columns[0]))
    frame = frame.rename(columns={frame.columns[0]: "date" if first in ("index", "date") else first})
    out = pd.DataFrame({"date": pd.to_datetime(frame["date"]).dt.date})
    for c in _PRICE_COLUMNS:
        out[c] = pd.to_numeric(frame[c], errors="coerce").astype("float64") if c in frame else float("nan")
    volume = pd.to_numeric(frame["volume"], errors="coerce") if "volume" in frame else pd.Series(float("nan"), index=frame.index)
    out["volume"] = volume.round().astype("Int64")
    out["symbol"] = symbol
    out["error"] = None
    return out


def _fetch_partition(provider: Provider, start: dt.date, end: dt.date) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol in batch["symbol"]:
                try:
                    frame = provider(symbol, start, end)
                    if frame is None or len(frame) == 0:
                        yield _error_row(symbol, "empty answer")
                        continue
                    yield provider_frame_to_bars(frame, symbol)[FETCH_SCHEMA.fieldNames()]
                except Exception as error:
                    yield _error_row(symbol, f"{type(error).__name__}: {error}")

    return run


def _error_row(symbol: str, message: str) -> pd.DataFrame:
    row = {c: [None] for c in FETCH_SCHEMA.fieldNames()}
    row["symbol"], row["error"] = [symbol], [message]
    return pd.DataFrame(row)


def fetch_from_provider(
    symbols: DataFrame,
    provider: Provider,
    as_of: dt.date,
    months: int = 6,
    tasks: int | None = None,
) -> DataFrame:
    """Bars of every distinct non-NULL symbol over ``months`` up to ``as_of``, plus error rows.

    Symbols are spread evenly over ``tasks`` tasks (default: the session's
    default parallelism) so provider calls run in parallel.
    """
    start = (pd.Timestamp(as_of) - pd.DateOffset(months=months)).date()
    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    spread = distinct.repartition(tasks or symbols.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_fetch_partition(provider, start, as_of), FETCH_SCHEMA).withColumn(
        "close", F.when(F.isnan("close"), None).otherwise(F.col("close"))
    )


def split_fetch(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars in bronze columns without ingestion time, one error row per failed symbol)."""
    bars = fetched.where(F.col("error").isNull()).drop("error")
    errors = fetched.where(F.col("error").isNotNull()).select("symbol", "error")
    return bars, errors
