"""Data-quality metrics and the per-layer reports.

Each report is one row. Its metrics are computed in as few scans as
possible: one aggregate over the rows grouped by their duplicate key carries
row and NULL counts, and is rolled up; set differences are anti joins.
One-row partial results are stacked with a union and folded by a global
aggregate, so no cross join is needed to put them side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.alerts import ALERT_TYPES, SEVERITIES
from marketlake.schemas import ALERTS, BRONZE_REQUIRED, FEATURES, RANKING, names
from marketlake.sources.tables import expected_symbols

SUCCESS, WARNING, FAILED = "SUCCESS", "WARNING", "FAILED"


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_count(df: DataFrame, column: str = "symbol", alias: str = "assets") -> DataFrame:
    return df.agg(F.count_distinct(column).alias(alias))


def approx_distinct_count(df: DataFrame, column: str = "symbol", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values; ``rsd`` is its relative standard deviation."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("approx_assets"))


def distinct_values(df: DataFrame, column: str = "symbol") -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each output name, rows whose mapped column is NULL."""
    return df.agg(*[F.coalesce(_count_if(F.col(c).isNull()), F.lit(0)).cast("bigint").alias(out) for out, c in columns.items()])


def key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count per key; NULL keys group together like values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_rows(df: DataFrame, keys: list[str], alias: str = "duplicated_trade_records") -> DataFrame:
    """Surplus rows beyond the first per key (three rows for a key count 2); 0 when empty."""
    return key_groups(df, keys).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias(alias))


def duplicate_keys(df: DataFrame, keys: list[str], alias: str = "duplicated_keys") -> DataFrame:
    """Keys seen more than once (three rows for a key count 1)."""
    return key_groups(df, keys).agg(F.coalesce(_count_if(F.col("_n") > 1), F.lit(0)).cast("bigint").alias(alias))


def date_range(df: DataFrame, column: str = "date") -> DataFrame:
    return df.agg(F.min(column).alias("min_trade_date"), F.max(column).alias("max_trade_date"))


def domain_violations(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.coalesce(_count_if(F.col("alert_type").isNotNull() & ~F.col("alert_type").isin(*ALERT_TYPES)), F.lit(0)).alias("invalid_alert_types"),
        F.coalesce(_count_if(F.col("severity").isNotNull() & ~F.col("severity").isin(*SEVERITIES)), F.lit(0)).alias("invalid_severity"),
    )


def range_violations(ranking: DataFrame) -> DataFrame:
    invalid = ranking.agg(F.coalesce(_count_if(F.col("rank_position") < 1), F.lit(0)).alias("invalid_rank_positions"))
    dups = duplicate_keys(ranking, ["rank_position"], "duplicated_ranks")
    return _fold([invalid, dups])


def snapshot_count(features: DataFrame) -> DataFrame:
    """Distinct symbol values, with and without the NULL group.

    The distinct symbols are found by a grouping (reduced map-side); counting
    its rows, and its non-NULL rows, gives both numbers.
    """
    symbols = features.select("symbol").distinct()
    return symbols.agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshot_rows"),
        F.count("symbol").cast("bigint").alias("assets_processed"),
    )


def missing_symbols(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected non-NULL symbols that equal no non-NULL actual symbol, exactly."""
    return expected_symbols(expected).join(distinct_values(actual), on="symbol", how="left_anti")


def _sorted_list(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.sort_array(F.collect_list(column)).alias(alias))


def _fold(parts: list[DataFrame]) -> DataFrame:
    """Put one-row frames side by side: stack them, then keep each column's value."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols.extend(p.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def _key_profile(df: DataFrame, symbol: str, date: str, extra: dict[str, str]) -> DataFrame:
    """Rows grouped by (symbol, date) with their row and NULL counts."""
    return df.groupBy(symbol, date).agg(
        F.count(F.lit(1)).alias("_n"),
        *[_count_if(F.col(c).isNull()).alias(out) for out, c in extra.items()],
    )


def _symbol_rollup(profile: DataFrame, date: str) -> DataFrame:
    """A (symbol, date) profile rolled up to one row per symbol value (NULL included).

    Counting these rows counts distinct symbols without a distinct aggregate,
    which Spark would plan by copying every row once per aggregate group.
    """
    return profile.groupBy("symbol").agg(
        F.sum("_n").alias("_n"),
        F.sum(F.when(F.col(date).isNull(), F.col("_n"))).alias("_null_key_date"),
        F.sum("_nc").alias("_nc"),
        F.sum("_nv").alias("_nv"),
        F.sum(F.col("_n") - 1).alias("_surplus"),
        _count_if(F.col("_n") > 1).alias("_repeated_keys"),
        F.min(date).alias("_min"),
        F.max(date).alias("_max"),
    )


def _status(checks: list[Column], failed: bool = False) -> Column:
    if failed:
        return F.lit(FAILED)
    nonzero = F.lit(False)
    for c in checks:
        nonzero = nonzero | c
    return F.when(nonzero, F.lit(WARNING)).otherwise(F.lit(SUCCESS))


# What stored reports say of each checked table: its columns (with types in bronze) and the required ones it lacks.
TABLES = "array<struct<table_name:string,columns:array<struct<name:string,type:string>>,missing_columns:array<string>>>"
REQUIRED = {"market_features": names(FEATURES), "asset_ranking": names(RANKING), "market_alerts": names(ALERTS)}


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required names that ``df`` lacks, in required order."""
    return [c for c in required if c not in df.columns]


def describe_tables(tables: dict[str, DataFrame]) -> Column:
    """The ``tables`` part of a stored report; reads no data. Tables not in ``REQUIRED`` are bronze."""
    found = []
    for name, df in tables.items():
        types = name not in REQUIRED
        columns = [F.struct(F.lit(f.name), F.lit(f.dataType.simpleString() if types else None).cast("string")) for f in df.schema.fields]
        missing = missing_columns(df, REQUIRED.get(name, BRONZE_REQUIRED))
        found.append(F.struct(F.lit(name), F.array(*columns), F.array(*[F.lit(c) for c in missing]).cast("array<string>")))
    return F.array(*found).cast(TABLES).alias("tables")


BRONZE_REPORT_COLUMNS = [
    "layer", "status", "rows_ingested", "expected_assets", "assets_processed", "missing_assets",
    "null_symbol", "null_trade_date", "null_close", "null_volume", "duplicated_trade_records",
    "min_trade_date", "max_trade_date",
]


def _failed_report(layer: str, columns: list[str], schema_of: dict[str, T.DataType], spark) -> DataFrame:
    row = {c: None for c in columns}
    row["layer"], row["status"] = layer, FAILED
    schema = T.StructType([T.StructField(c, schema_of.get(c, T.LongType())) for c in columns])
    return spark.createDataFrame([tuple(row[c] for c in columns)], schema)


_TYPES = {
    "layer": T.StringType(), "status": T.StringType(), "missing_assets": T.ArrayType(T.StringType()),
    "min_trade_date": T.DateType(), "max_trade_date": T.DateType(),
}

# The bronze report's columns and types (counts are bigint).
BRONZE_REPORT_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.LongType())) for c in BRONZE_REPORT_COLUMNS]
)


def bronze_report(batch: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quality of one bronze batch against the watchlist; one row.

    WARNING when a watchlist symbol is missing or any NULL / duplicate count is
    non-zero; FAILED when a required column is absent. Extra symbols and
    informational counts never warn.
    """
    if [c for c in BRONZE_REQUIRED if c not in batch.columns]:
        return _failed_report("bronze", BRONZE_REPORT_COLUMNS, _TYPES, batch.sparkSession)
    closes = batch.withColumn("close", F.when(F.isnan("close"), None).otherwise(F.col("close")))
    profile = _symbol_rollup(_key_profile(closes, "symbol", "date", {"_nc": "close", "_nv": "volume"}), "date")
    counts = profile.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_ingested"),
        F.count("symbol").cast("bigint").alias("assets_processed"),
        F.coalesce(F.sum(F.when(F.col("symbol").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_symbol"),
        F.coalesce(F.sum("_null_key_date"), F.lit(0)).cast("bigint").alias("null_trade_date"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("null_close"),
        F.coalesce(F.sum("_nv"), F.lit(0)).cast("bigint").alias("null_volume"),
        F.coalesce(F.sum("_surplus"), F.lit(0)).cast("bigint").alias("duplicated_trade_records"),
        F.min("_min").alias("min_trade_date"),
        F.max("_max").alias("max_trade_date"),
    )
    expected = expected_symbols(watchlist).agg(F.count(F.lit(1)).alias("expected_assets"))
    missing = _sorted_list(missing_symbols(watchlist, batch), "symbol", "missing_assets")
    folded = _fold([counts, expected, missing])
    checks = [F.size("missing_assets") > 0] + [
        F.col(c) > 0 for c in ["null_symbol", "null_trade_date", "null_close", "null_volume", "duplicated_trade_records"]
    ]
    return folded.select(F.lit("bronze").alias("layer"), _status(checks).alias("status"), *[
        c for c in BRONZE_REPORT_COLUMNS[2:]
    ])


SILVER_REPORT_COLUMNS = [
    "layer", "status", "rows_processed", "expected_assets", "assets_processed", "missing_assets",
    "null_symbol", "null_trade_date", "null_close", "null_volume", "duplicated_trade_records",
    "snapshot_rows", "min_trade_date", "max_trade_date",
]


SILVER_METRIC_COLUMNS = ["symbol", "trade_date", "close", "volume"]


def silver_report(bronze: DataFrame, features: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Quality of the feature history against all of bronze; one row.

    ``missing_assets`` compares symbol values with NULL equal to NULL, so a
    NULL symbol never counts as missing. WARNING also when the snapshot would
    have a row more than there are named assets (a NULL symbol group).

    Every metric reads only symbol, trade_date, close and volume, which the
    feature history shares row for row with the resolved bars. A caller
    holding the resolved bars can pass them with
    ``required=SILVER_METRIC_COLUMNS`` and skip computing the features.
    """
    required = names(FEATURES) if required is None else required
    if [c for c in required if c not in features.columns]:
        return _failed_report("silver", SILVER_REPORT_COLUMNS, _TYPES, features.sparkSession)
    profile = _symbol_rollup(_key_profile(features, "symbol", "trade_date", {"_nc": "close", "_nv": "volume"}), "trade_date")
    counts = profile.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_processed"),
        F.count(F.lit(1)).cast("bigint").alias("snapshot_rows"),
        F.count("symbol").cast("bigint").alias("assets_processed"),
        F.coalesce(F.sum(F.when(F.col("symbol").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_symbol"),
        F.coalesce(F.sum("_null_key_date"), F.lit(0)).cast("bigint").alias("null_trade_date"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("null_close"),
        F.coalesce(F.sum("_nv"), F.lit(0)).cast("bigint").alias("null_volume"),
        F.coalesce(F.sum("_repeated_keys"), F.lit(0)).cast("bigint").alias("duplicated_trade_records"),
        F.min("_min").alias("min_trade_date"),
        F.max("_max").alias("max_trade_date"),
    )
    expected = distinct_values(bronze).agg(F.count(F.lit(1)).alias("expected_assets"))
    gone = bronze.select("symbol").distinct().subtract(features.select("symbol").distinct())
    missing = _sorted_list(gone, "symbol", "missing_assets")
    folded = _fold([counts, expected, missing])
    checks = [F.size("missing_assets") > 0, F.col("snapshot_rows") != F.col("assets_processed")] + [
        F.col(c) > 0 for c in ["null_symbol", "null_trade_date", "null_close", "null_volume", "duplicated_trade_records"]
    ]
    return folded.select(F.lit("silver").alias("layer"), _status(checks).alias("status"), *SILVER_REPORT_COLUMNS[2:])


GOLD_CHECKS = [
    "null_ranking_symbol", "null_ranking_trade_date", "null_ranking_score", "null_ranking_position",
    "duplicated_ranks", "invalid_rank_positions", "null_alert_symbol", "null_alert_trade_date",
    "null_alert_type", "null_alert_severity", "invalid_alert_types", "invalid_severity", "duplicated_alerts",
]
GOLD_REPORT_COLUMNS = ["layer", "status", "ranking_rows", "ranking_assets", "alert_rows", "assets_with_alert",
                       *GOLD_CHECKS, "min_trade_date", "max_trade_date"]


# What the gold report's metrics read.
GOLD_METRIC_COLUMNS = {
    "asset_ranking": ["symbol", "trade_date", "score_final", "rank_position"],
    "market_alerts": ["symbol", "trade_date", "alert_type", "severity"],
}


def gold_report(ranking: DataFrame, alerts: DataFrame, required: dict[str, list[str]] = GOLD_METRIC_COLUMNS) -> DataFrame:
    """Quality of the ranking and the alerts together; one row.

    WARNING when any of the thirteen checks is non-zero; FAILED when either table
    lacks a ``required`` column.
    """
    if missing_columns(ranking, required["asset_ranking"]) or missing_columns(alerts, required["market_alerts"]):
        return _failed_report("gold", GOLD_REPORT_COLUMNS, _TYPES, ranking.sparkSession)
    by_rank = key_groups(ranking, ["rank_position"])
    assets = ranking.select("symbol").distinct().agg(F.count("symbol").alias("ranking_assets"))
    rank_counts = ranking.agg(
        F.count(F.lit(1)).alias("ranking_rows"),
        F.coalesce(_count_if(F.col("symbol").isNull()), F.lit(0)).alias("null_ranking_symbol"),
        F.coalesce(_count_if(F.col("trade_date").isNull()), F.lit(0)).alias("null_ranking_trade_date"),
        F.coalesce(_count_if(F.col("score_final").isNull()), F.lit(0)).alias("null_ranking_score"),
        F.coalesce(_count_if(F.col("rank_position").isNull()), F.lit(0)).alias("null_ranking_position"),
        F.coalesce(_count_if(F.col("rank_position") < 1), F.lit(0)).alias("invalid_rank_positions"),
        F.min("trade_date").alias("min_trade_date"),
        F.max("trade_date").alias("max_trade_date"),
    )
    dup_ranks = by_rank.agg(F.coalesce(_count_if(F.col("_n") > 1), F.lit(0)).alias("duplicated_ranks"))
    # Alerts grouped once by their duplicate key carry every alert count.
    bad_severity = F.col("severity").isNotNull() & ~F.col("severity").isin(*SEVERITIES)
    alert_keys = alerts.groupBy("symbol", "trade_date", "alert_type").agg(
        F.count(F.lit(1)).alias("_n"),
        _count_if(F.col("severity").isNull()).alias("_null_severity"),
        _count_if(bad_severity).alias("_bad_severity"),
    )
    bad_type = F.col("alert_type").isNotNull() & ~F.col("alert_type").isin(*ALERT_TYPES)
    alert_counts = alert_keys.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("alert_rows"),
        F.coalesce(F.sum(F.when(F.col("symbol").isNull(), F.col("_n"))), F.lit(0)).alias("null_alert_symbol"),
        F.coalesce(F.sum(F.when(F.col("trade_date").isNull(), F.col("_n"))), F.lit(0)).alias("null_alert_trade_date"),
        F.coalesce(F.sum(F.when(F.col("alert_type").isNull(), F.col("_n"))), F.lit(0)).alias("null_alert_type"),
        F.coalesce(F.sum("_null_severity"), F.lit(0)).alias("null_alert_severity"),
        F.coalesce(F.sum(F.when(bad_type, F.col("_n"))), F.lit(0)).alias("invalid_alert_types"),
        F.coalesce(F.sum("_bad_severity"), F.lit(0)).alias("invalid_severity"),
        F.coalesce(_count_if(F.col("_n") > 1), F.lit(0)).alias("duplicated_alerts"),
    )
    alerted = alerts.select("symbol").distinct().agg(F.count(F.lit(1)).alias("assets_with_alert"))
    folded = _fold([rank_counts, assets, dup_ranks, alert_counts, alerted])
    checks = [F.col(c) > 0 for c in GOLD_CHECKS]
    return folded.select(
        F.lit("gold").alias("layer"),
        _status(checks).alias("status"),
        *[F.col(c).cast("bigint").alias(c) for c in GOLD_REPORT_COLUMNS[2:-2]],
        "min_trade_date",
        "max_trade_date",
    )


def bronze_reports_by_run(bronze: DataFrame, watchlist: DataFrame, run_dates: list) -> DataFrame:
    """bronze_report for each listed ingestion_date in one pass, keyed by ``ingestion_date``.

    The rows of all runs are profiled by one grouping. Missing symbols come
    from pairing the watchlist with the listed run dates (a literal array of
    a few dates, exploded on the watchlist side) and removing the delivered
    (run, symbol) pairs with an anti join.
    """
    closes = bronze.withColumn("close", F.when(F.isnan("close"), None).otherwise(F.col("close")))
    # Nearly every row is a group of its own, so rows are shuffled first: no task holds the groups of a whole file split.
    dealt = closes.select("ingestion_date", "symbol", "date", "close", "volume").repartition("ingestion_date", "symbol", "date")
    profile = dealt.groupBy("ingestion_date", "symbol", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        _count_if(F.col("close").isNull()).alias("_nc"),
        _count_if(F.col("volume").isNull()).alias("_nv"),
    )
    per_symbol = profile.groupBy("ingestion_date", "symbol").agg(
        F.sum("_n").alias("_n"),
        F.sum(F.when(F.col("date").isNull(), F.col("_n"))).alias("_null_date"),
        F.sum("_nc").alias("_nc"),
        F.sum("_nv").alias("_nv"),
        F.sum(F.col("_n") - 1).alias("_surplus"),
        F.min("date").alias("_min"),
        F.max("date").alias("_max"),
    )
    counts = per_symbol.groupBy("ingestion_date").agg(
        F.sum("_n").cast("bigint").alias("rows_ingested"),
        F.count("symbol").cast("bigint").alias("assets_processed"),
        F.coalesce(F.sum(F.when(F.col("symbol").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_symbol"),
        F.coalesce(F.sum("_null_date"), F.lit(0)).cast("bigint").alias("null_trade_date"),
        F.sum("_nc").cast("bigint").alias("null_close"),
        F.sum("_nv").cast("bigint").alias("null_volume"),
        F.sum("_surplus").cast("bigint").alias("duplicated_trade_records"),
        F.min("_min").alias("min_trade_date"),
        F.max("_max").alias("max_trade_date"),
    )
    expected = expected_symbols(watchlist)
    n_expected = expected.agg(F.count(F.lit(1))).scalar()
    runs = F.array(*[F.lit(d).cast("date") for d in run_dates]) if run_dates else F.array().cast("array<date>")
    pairs = expected.select("symbol", F.explode(runs).alias("ingestion_date"))
    delivered = closes.where(F.col("symbol").isNotNull()).select("ingestion_date", "symbol").distinct()
    missing = (
        pairs.join(delivered, on=["ingestion_date", "symbol"], how="left_anti")
        .groupBy("ingestion_date")
        .agg(F.sort_array(F.collect_list("symbol")).alias("_missing"))
    )
    joined = counts.where(F.col("ingestion_date").isin(*run_dates)).join(missing, on="ingestion_date", how="left")
    with_lists = joined.withColumn("missing_assets", F.coalesce("_missing", F.array().cast("array<string>")))
    checks = [F.size("missing_assets") > 0] + [
        F.col(c) > 0 for c in ["null_symbol", "null_trade_date", "null_close", "null_volume", "duplicated_trade_records"]
    ]
    return with_lists.select(
        "ingestion_date",
        F.lit("bronze").alias("layer"),
        _status(checks).alias("status"),
        "rows_ingested",
        n_expected.cast("bigint").alias("expected_assets"),
        *BRONZE_REPORT_COLUMNS[4:],
    )


# Sanity rules of a daily bar: rule name and the condition that breaks it.
BAR_RULES = (
    ("high_below_low", lambda: F.col("high") < F.col("low")),
    ("close_above_high", lambda: F.col("close") > F.col("high")),
    ("close_below_low", lambda: F.col("close") < F.col("low")),
    ("non_positive_price", lambda: (F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0)),
    ("zero_volume", lambda: F.col("volume") == 0),
    ("negative_volume", lambda: F.col("volume") < 0),
)


def bar_anomalies(bronze: DataFrame) -> DataFrame:
    """One row per bronze row and broken sanity rule, in one scan.

    NULL values never break a rule; NaN prices count as NULL.
    """
    prices = ["open", "high", "low", "close"]
    clean = bronze.select(
        "symbol", "date", "ingestion_timestamp", "ingestion_date",
        *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) for c in prices], "volume",
    )
    broken = F.array(*[F.when(test(), F.lit(name)) for name, test in BAR_RULES])
    flagged = clean.select("*", F.explode(broken).alias("rule")).where(F.col("rule").isNotNull())
    return flagged.select(
        "symbol", F.col("date").alias("trade_date"), "ingestion_timestamp", "ingestion_date", "rule", *prices, "volume"
    )
