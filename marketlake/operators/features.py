"""Per-symbol time-series features over resolved bars.

Offsets count rows, not calendar days: a symbol's series is its resolved bars
ordered by ``trade_date`` (NULL last), with no gap filling. All features share
one window specification, so Spark plans a single exchange on ``symbol`` and a
single sort for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.schemas import FEATURES, names

FEATURE_COLUMNS = names(FEATURES)
SNAPSHOT_VALUE_COLUMNS = FEATURE_COLUMNS[2:]

# Window lengths, in rows.
RETURN_SHORT = 1
RETURN_LONG = 30
SMA_SHORT = 7
SMA_LONG = 30
VOLATILITY_ROWS = 7


def series_window(by: list[str] | None = None) -> Window:
    by = by or ["symbol"]
    return Window.partitionBy(*by).orderBy(F.col("trade_date").asc_nulls_last())


def _simple_return(w: Window, offset: int):
    earlier = F.lag("close", offset).over(w)
    # A zero earlier close gives NULL rather than infinity or an error.
    return F.try_divide(F.col("close"), earlier) - F.lit(1.0)


def market_features(bars: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Returns, moving averages and volatility for every resolved bar.

    ``by`` names the series key, ``symbol`` by default; replays add the run
    date to it. No row depends on later rows of its series.
    """
    by = by or ["symbol"]
    w = series_window(by)
    with_returns = bars.select(
        *by,
        "trade_date",
        "close",
        "volume",
        _simple_return(w, RETURN_SHORT).alias("return_1d"),
        _simple_return(w, RETURN_LONG).alias("return_30d"),
        F.avg("close").over(w.rowsBetween(-(SMA_SHORT - 1), 0)).alias("sma_7"),
        F.avg("close").over(w.rowsBetween(-(SMA_LONG - 1), 0)).alias("sma_30"),
    )
    return with_returns.withColumn(
        "volatility_7d",
        F.stddev_samp("return_1d").over(w.rowsBetween(-(VOLATILITY_ROWS - 1), 0)),
    )


def latest_snapshot(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each symbol's feature row with the latest trade_date, taken whole.

    A NULL trade_date is chosen only when the symbol has no dated row. The
    features come partitioned by the series key, so this aggregate adds no
    exchange.
    """
    by = by or ["symbol"]
    latest = features.groupBy(*by).agg(
        F.max(F.struct("trade_date", *SNAPSHOT_VALUE_COLUMNS)).alias("_row")
    )
    return latest.select(*by, *[F.col(f"_row.{c}").alias(c) for c in FEATURE_COLUMNS[1:]])


# Rows of a series that the features of its last row depend on: the
# thirty-row return looks 30 rows back.
TAIL_ROWS = RETURN_LONG + 1


def snapshot_from_bars(bars: DataFrame, by: list[str] | None = None) -> DataFrame:
    """latest_snapshot of market_features, computed from each series' tail only.

    The latest dated row's features depend on at most the 31 latest dated
    rows, and the NULL-dated row sorts after it, so keeping the 31 newest rows
    per series (a per-group top-k that Spark plans as a window group limit)
    gives exactly the same snapshot as the full history.
    """
    by = by or ["symbol"]
    newest_first = Window.partitionBy(*by).orderBy(F.col("trade_date").desc_nulls_last())
    tail = bars.withColumn("_pos", F.row_number().over(newest_first)).where(F.col("_pos") <= TAIL_ROWS)
    return latest_snapshot(market_features(tail.drop("_pos"), by), by)


def sort_features(features: DataFrame) -> DataFrame:
    """The feature history ordered by symbol, then trade_date, NULLs last."""
    return features.orderBy(F.col("symbol").asc_nulls_last(), F.col("trade_date").asc_nulls_last())
