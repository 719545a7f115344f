"""Price histories derived from bronze: versions over time, two sources as one, longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import nan_to_null
from marketlake.operators.bars import KEYS, preference, project_bars


def bar_versions(bronze: DataFrame) -> DataFrame:
    """The distinct successive states of every bar, each with its period of validity.

    A row holds the close and volume that a bar kept from ingestion date
    ``valid_from`` until ``valid_to``, when its next version starts (NULL for the current one).
    Refetches that leave the resolved bar as it was add no row. ``bars_as_of``
    reads the table as of any date.
    """
    bars = project_bars(bronze, keep=("ingestion_date",))
    per_date = bars.groupBy(*KEYS, "ingestion_date").agg(F.max(preference()).alias("_best"))
    in_order = Window.partitionBy(*KEYS).orderBy("ingestion_date")
    as_of = per_date.withColumn("_best", F.max("_best").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    value = F.struct(F.col("_best.close").alias("close"), F.col("_best.volume").alias("volume"))
    states = as_of.select(*KEYS, "ingestion_date", value.alias("_value"), F.lag(value).over(in_order).alias("_before"))
    # The first state has none before it; later ones may hold two NULLs, but are never NULL themselves.
    changes = states.where(F.col("_before").isNull() | ~F.col("_value").eqNullSafe(F.col("_before")))
    return changes.select(
        *KEYS,
        F.col("_value.close").alias("close"),
        F.col("_value.volume").alias("volume"),
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(in_order).alias("valid_to"),
    )


def bars_as_of(versions: DataFrame, date: Column) -> DataFrame:
    """The resolved bars as bronze stood on ``date``, from ``bar_versions``."""
    valid = (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))
    return versions.where(valid).drop("valid_from", "valid_to")


UPPER_CASE = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def unify_sources(bronze: DataFrame, legacy: DataFrame) -> DataFrame:
    """One price history from two bronze-shaped sources, and where they differ.

    Symbols match without regard to surrounding spaces and the case of a-z. A bar is
    taken whole from bronze, unless only the legacy source has it, or only that one
    has both its close and its volume. Rows without symbol or date are left out.
    """

    def tagged(rows: DataFrame, source: str) -> DataFrame:
        bars = project_bars(rows).withColumn("symbol", F.translate(F.trim("symbol"), *UPPER_CASE))
        return bars.where((F.col("symbol") != "") & F.col("trade_date").isNotNull()).withColumn("source", F.lit(source))

    both = tagged(bronze, "bronze").unionByName(tagged(legacy, "legacy"))
    best = {s: F.max(F.when(F.col("source") == s, preference())).alias(s) for s in ("bronze", "legacy")}
    merged = both.groupBy(*KEYS).agg(*best.values())
    from_legacy = F.col("bronze").isNull() | F.coalesce(F.col("legacy.complete") > F.col("bronze.complete"), F.lit(False))
    chosen = F.when(from_legacy, F.col("legacy")).otherwise(F.col("bronze"))
    return merged.select(
        *KEYS,
        chosen["close"].alias("close"),
        chosen["volume"].alias("volume"),
        F.when(from_legacy, F.lit("legacy")).otherwise(F.lit("bronze")).alias("source"),
        F.col("bronze.close").alias("bronze_close"),
        F.col("legacy.close").alias("legacy_close"),
        (F.try_divide(F.col("legacy.close"), F.col("bronze.close")) - 1).alias("difference"),
    )


def period_bars(bronze: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars of every symbol.

    Each day counts once, with its winning row. The open is the period's first one
    that is known, the close its last; a value missing on all days is NULL. Periods that
    the data cut short are kept.
    """
    prices = {c: nan_to_null(F.col(c).cast("double")) for c in ("open", "high", "low", "close")}
    days = bronze.withColumns(prices).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    order = F.struct(preference().alias("first"), "open", "high", "low")
    best = days.groupBy("symbol", "date").agg(F.max(order).alias("_best"))
    bars = best.select("symbol", "date", "_best.open", "_best.high", "_best.low", "_best.first.close", "_best.first.volume")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month")])
    spread = bars.withColumn("_period", F.explode(periods)).select("*", "_period.*")
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("date", c))
    return spread.groupBy("symbol", "period", "period_start").agg(
        F.min(dated("open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(dated("close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )
