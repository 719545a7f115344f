"""Bronze-level metrics, quality reports and run-log views over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import alerts as al
from marketlake.operators import features, quality, ranking, runs
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs
from marketlake.session import cut_lineage, work_folder
from marketlake.sources import lake as lk
from marketlake.sources import vendor

NULL_COLUMNS = {"null_symbol": "symbol", "null_trade_date": "date", "null_close": "close", "null_volume": "volume"}


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_count(inputs.bronze(spark, folder))


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_count(inputs.bronze(spark, folder))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_count(inputs.bronze(spark, folder))


def distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_values(inputs.bronze(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(inputs.bronze(spark, folder), NULL_COLUMNS)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(inputs.bronze(spark, folder), ["symbol", "date"])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(inputs.bronze(spark, folder), ["symbol", "date"])


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_range(inputs.bronze(spark, folder))


def latest_batch(bronze: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Rows of one run's partition: ``run_date``, or the latest ingestion_date."""
    if run_date is not None:
        return bronze.where(F.col("ingestion_date") == F.lit(run_date))
    newest = bronze.agg(F.max("ingestion_date")).scalar()
    return bronze.where(F.col("ingestion_date") == newest)


def missing_assets(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    batch = latest_batch(inputs.bronze(spark, folder), run_date)
    return quality.missing_symbols(inputs.watchlist(spark, folder), batch)


def _stored(report: DataFrame, layer: str, run_date: dt.date) -> DataFrame:
    """The report stored as JSON in a fresh lake, read back."""
    return lk.stored_report(report, lk.Lake(work_folder(report.sparkSession, f"{layer}-report")), layer, run_date)


def bronze_report(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    bronze = inputs.bronze(spark, folder)
    run_date = run_date or inputs.latest_run_date(bronze)
    return _stored(quality.bronze_report(latest_batch(bronze, run_date), inputs.watchlist(spark, folder)), "bronze", run_date)


def silver_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze = inputs.bronze(spark, folder)
    report = quality.silver_report(bronze, resolve_bars(bronze), required=quality.SILVER_METRIC_COLUMNS)
    return _stored(report, "silver", inputs.latest_run_date(bronze))


def gold_report(spark: SparkSession, folder: str) -> DataFrame:
    # Ranking and alerts both derive from the snapshot: compute it once.
    bronze = inputs.bronze(spark, folder)
    snapshot = cut_lineage(features.snapshot_from_bars(resolve_bars(bronze)))
    report = quality.gold_report(ranking.asset_ranking(snapshot), al.raise_alerts(snapshot))
    return _stored(report, "gold", inputs.latest_run_date(bronze))


def quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports of all three layers for the latest run, stored as JSON and read back, one row per checked table.

    Each names the table's columns and the required ones it lacks. A table that
    lacks one is FAILED, and its report is stored without metrics.
    """
    bronze, watchlist = inputs.bronze(spark, folder), inputs.watchlist(spark, folder)
    run_date = inputs.latest_run_date(bronze)
    lake = lk.Lake(work_folder(spark, "quality-reports"))
    batch, export = latest_batch(bronze, run_date).drop("ingestion_date"), vendor.normalize_columns(inputs.legacy(spark, folder))
    bars = resolve_bars(bronze)
    history = features.market_features(bars)
    snapshot = cut_lineage(features.snapshot_from_bars(bars))
    ranked, alerts = ranking.asset_ranking(snapshot), al.raise_alerts(snapshot)
    reports = [
        ("bronze", quality.bronze_report(batch, watchlist), {"price_bars": batch}),
        ("bronze", quality.bronze_report(export, watchlist), {"legacy_bars": export}),
        ("silver", quality.silver_report(bronze, history), {"market_features": history}),
        ("gold", quality.gold_report(ranked, alerts, quality.REQUIRED), {"asset_ranking": ranked, "market_alerts": alerts}),
    ]
    for layer, report, tables in reports:
        lk.write_report(report.select("*", quality.describe_tables(tables)), lake, layer, run_date)
    schema = T.StructType.fromDDL(f"layer string, status string, tables {quality.TABLES}")
    stored = [lk.read_reports(spark, lake, layer, schema) for layer in ("bronze", "silver", "gold")]
    tables = stored[0].union(stored[1]).union(stored[2]).select("layer", "status", F.explode("tables").alias("t"))
    return tables.select("layer", "t.table_name", F.col("t.columns.name").alias("columns"), "t.missing_columns", "status")


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return runs.partition_inventory(inputs.bronze(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return runs.bar_revisions(inputs.bronze(spark, folder))


def catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.catch_up_runs(inputs.scheduler_runs(spark, folder))


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.fetch_error_summary(inputs.fetch_attempts(spark, folder))


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_coverage(
        inputs.scheduler_runs(spark, folder), inputs.bronze(spark, folder), inputs.watchlist(spark, folder)
    )


def restart_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """What each stopped run still owes; ``jobs.finish_stopped_run`` fetches it
    and appends it under the stopped run's own start time."""
    return runs.restart_stopped_run(
        inputs.scheduler_runs(spark, folder), inputs.bronze(spark, folder), inputs.watchlist(spark, folder)
    )


def bar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bar_anomalies(inputs.bronze(spark, folder))


def symbol_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days each symbol lacks, against its market's calendar inferred from all bars."""
    return runs.symbol_coverage_gaps(resolve_bars(inputs.bronze(spark, folder)), inputs.watchlist(spark, folder))
