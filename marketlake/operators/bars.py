"""From bronze bars to one resolved bar per symbol and trading day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import nan_to_null

KEYS = ["symbol", "trade_date"]


def project_bars(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow bronze to the five columns silver uses, one row per input row.

    ``date`` becomes ``trade_date``; a NaN close becomes NULL. ``close`` is used,
    never ``adj_close``. ``keep`` names further columns to carry through.
    """
    return bronze.select(
        F.col("symbol").cast("string").alias("symbol"),
        F.col("date").cast("date").alias("trade_date"),
        nan_to_null(F.col("close").cast("double")).alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("ingestion_timestamp").cast("timestamp").alias("ingestion_timestamp"),
        *keep,
    )


def preference() -> Column:
    """The order in which one observation of a bar beats another.

    Compared field by field, largest wins: complete rows (close and volume both
    present) first, then the newest ingestion, then the higher close, then the
    higher volume. Spark orders NULL below every value inside a struct, so a
    NULL timestamp counts as oldest and a NULL close or volume as lowest.
    Every output column is in the struct, so rows still tied are identical.
    """
    complete = (F.col("close").isNotNull() & F.col("volume").isNotNull()).cast("int")
    return F.struct(
        complete.alias("complete"),
        F.col("ingestion_timestamp"),
        F.col("close"),
        F.col("volume"),
    )


def dedup_bars(bars: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One whole winning row per ``(symbol, trade_date)``; NULL keys group together.

    A ``max`` over the preference struct instead of a ranking window: each map
    task already reduces its repeated versions before the shuffle, and a hot
    symbol spreads over its dates.
    The result is independent of input order and idempotent.
    """
    keys = keys or KEYS
    best = bars.groupBy(*keys).agg(F.max(preference()).alias("_best"))
    return best.select(
        *keys,
        F.col("_best.close").alias("close"),
        F.col("_best.volume").alias("volume"),
        F.col("_best.ingestion_timestamp").alias("ingestion_timestamp"),
    )


def resolve_bars(bronze: DataFrame) -> DataFrame:
    """project_bars followed by dedup_bars."""
    return dedup_bars(project_bars(bronze))
