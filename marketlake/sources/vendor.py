"""Bars from a vendor export used as the quote provider.

The export is an untyped file: header names vary in case and blanks, dates
are text in several layouts, volume is floating point and NaN marks missing
prices. ``normalize_frame`` turns it into bronze columns; ``fetch_history``
answers a fetch request (symbols, six months up to an as-of date) from it as
a distributed scan with a semi join, rather than one provider call per
symbol on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import normalize_name, parse_date_text
from marketlake.schemas import BRONZE, BRONZE_REQUIRED
from marketlake.sources.tables import align, expected_symbols

LOOKBACK_MONTHS = 6


class NoDataFetched(RuntimeError):
    """No requested symbol returned any bar."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name`` (``" Adj Close "`` -> ``adj_close``)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def missing_required(columns: list[str], required: list[str] = BRONZE_REQUIRED) -> list[tuple[int, str]]:
    """Required names absent from ``columns``, with their 1-based place in ``required``."""
    have = set(columns)
    return [(i, name) for i, name in enumerate(required, start=1) if name not in have]


def with_parsed_dates(export: DataFrame) -> DataFrame:
    """Normalised export with ``date_text`` kept and ``date`` parsed (NULL if unparseable)."""
    normalized = normalize_columns(export)
    return normalized.withColumnRenamed("date", "date_text").withColumn("date", parse_date_text("date_text"))


def coerce_dates(export: DataFrame) -> DataFrame:
    """One row per distinct date text: its parsed date and whether it parsed."""
    texts = normalize_columns(export).select(F.col("date").alias("date_text")).distinct()
    parsed = parse_date_text("date_text")
    return texts.select("date_text", parsed.alias("trade_date"), parsed.isNotNull().alias("valid"))


def to_bronze(export: DataFrame) -> DataFrame:
    """Every export row in bronze columns; unparseable dates become NULL."""
    return align(with_parsed_dates(export), BRONZE, nan_to_null=True)


def fetch_history(
    export: DataFrame,
    symbols: DataFrame,
    as_of: dt.date,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Bars of the requested symbols with ``as_of - months < date <= as_of``.

    Symbols match exactly (case and blanks count). Month ends clamp, so
    2026-08-31 minus six months is 2026-02-28. Rows with unparseable dates
    never qualify. Repeated rows are kept.
    """
    bars = to_bronze(export)
    start = F.add_months(F.lit(as_of), -months)
    window = bars.where((F.col("date") > start) & (F.col("date") <= F.lit(as_of)))
    return window.join(expected_symbols(symbols), on="symbol", how="left_semi").select(
        *[c for c in BRONZE.fieldNames() if c != "ingestion_timestamp"]
    )


def require_rows(df: DataFrame) -> DataFrame:
    """``df`` unchanged, or ``NoDataFetched`` when it has no row."""
    if df.isEmpty():
        raise NoDataFetched("no requested symbol returned data")
    return df


def split_by_date_validity(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted bronze rows, quarantined raw rows with a reason)."""
    parsed = with_parsed_dates(export)
    accepted = align(parsed.where(F.col("date").isNotNull()), BRONZE, nan_to_null=True)
    raw = [c for c in parsed.columns if c != "date"]
    quarantined = parsed.where(F.col("date").isNull()).select(
        *[F.col(c) for c in raw], F.lit("unparseable date").alias("reason")
    )
    return accepted, quarantined
