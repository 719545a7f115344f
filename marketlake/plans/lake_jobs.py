"""The lake jobs run over a folder of input tables, each into a fresh lake.

Every function takes ``(spark, folder)``: ``price_bars`` serves as the bronze
lake so far, ``legacy_bars`` as the quote provider and ``watchlist`` as the
symbol list. Writes go to a new lake under the session's shared work folder
(``spark.checkpoint.dir``), and the result is read back from what was
written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import alerts as al
from marketlake.operators import analysis, features, quality, ranking
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs, jobs, replay
from marketlake.plans.vendor_export import DEFAULT_AS_OF
from marketlake.schemas import BRONZE, FAILED_CALLS, FEATURES, RANKING, names
from marketlake.session import cut_lineage, work_folder
from marketlake.sources import catalog, versions
from marketlake.sources import lake as lk
from marketlake.sources.vendor import NoDataFetched


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """The scheduled run time of a logical date: 23:00 UTC that day."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, 23, 0, tzinfo=dt.timezone.utc)


def _new_lake(spark: SparkSession, name: str) -> lk.Lake:
    return lk.Lake(work_folder(spark, name))


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return features.snapshot_from_bars(resolve_bars(inputs.bronze(spark, folder)))


def write_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """price_bars appended as one batch to an empty lake, read back."""
    lake = _new_lake(spark, "write-bronze")
    lk.append_partition(inputs.bronze(spark, folder), lake.bronze, BRONZE)
    return lk.read_bronze_lake(spark, lake)


def write_silver(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """The snapshot appended under ``run_date`` (default: the latest bronze run), read back."""
    bronze = inputs.bronze(spark, folder)
    run_date = run_date or inputs.latest_run_date(bronze)
    lake = _new_lake(spark, "write-silver")
    versions.write(features.snapshot_from_bars(resolve_bars(bronze)), lake.silver, FEATURES, {run_date: "given"})
    return lk.read_silver_lake(spark, lake)


def write_gold(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Ranking and alerts appended under ``run_date``; the ranking read back."""
    bronze = inputs.bronze(spark, folder)
    run_date = run_date or inputs.latest_run_date(bronze)
    # Ranking and alerts both derive from the snapshot: compute it once.
    snapshot = cut_lineage(features.snapshot_from_bars(resolve_bars(bronze)))
    lake = _new_lake(spark, "write-gold")
    lk.store_gold(ranking.asset_ranking(snapshot), al.raise_alerts(snapshot), lake, {run_date: "given"})
    return lk.read_ranking_lake(spark, lake)


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """The latest bronze run's report stored as JSON and read back."""
    bronze = inputs.bronze(spark, folder)
    run_date = inputs.latest_run_date(bronze)
    report = quality.bronze_report(bronze.where(F.col("ingestion_date") == F.lit(run_date)), inputs.watchlist(spark, folder))
    lake = _new_lake(spark, "write-report")
    lk.write_report(report, lake, "bronze", run_date)
    return lk.read_reports(spark, lake, "bronze", report.schema)


def bronze_ingest(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The bronze job with the vendor export as provider; the appended rows."""
    lake = _new_lake(spark, "bronze-ingest")
    stored = jobs.bronze_job(
        spark, lake, inputs.legacy(spark, folder), inputs.watchlist(spark, folder), as_of, default_run_ts(as_of)
    )
    return stored.select(*names(BRONZE))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """The silver job over price_bars; the snapshot rows it stored."""
    lake = _new_lake(spark, "silver-build")
    stored = jobs.silver_job(spark, lake, dt.datetime.now(dt.timezone.utc), bronze=inputs.bronze(spark, folder))
    return stored.select(*names(FEATURES))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """The gold job over the current snapshot; the ranking rows it stored."""
    lake = _new_lake(spark, "gold-build")
    stored = jobs.gold_job(spark, lake, dt.datetime.now(dt.timezone.utc), snapshot=_snapshot(spark, folder))
    return stored.select(*names(RANKING))


def _database() -> str:
    return f"market_gold_{uuid.uuid4().hex[:10]}"


def lake_refresh(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily chain over price_bars plus a new batch from the vendor export."""
    lake = _new_lake(spark, "lake-refresh")
    database = _database()
    stored = jobs.lake_refresh(
        spark,
        lake,
        inputs.legacy(spark, folder),
        inputs.watchlist(spark, folder),
        as_of,
        default_run_ts(as_of),
        earlier_bronze=inputs.bronze(spark, folder),
        database=database,
    )
    # Made for this call; the tables are external, so their files stay.
    spark.sql(f"DROP DATABASE `{database}` CASCADE")
    return stored.select(*names(RANKING))


def recover_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Gold written for the latest bronze run after its tables were registered;
    the partitions the catalog lists once they are recovered."""
    bronze = inputs.bronze(spark, folder)
    run_date = inputs.latest_run_date(bronze)
    lake = _new_lake(spark, "recover-partitions")
    database = _database()
    catalog.register_gold_tables(spark, lake, database)
    jobs.gold_job(spark, lake, default_run_ts(run_date), snapshot=_snapshot(spark, folder))
    catalog.recover_partitions(spark, database)
    found = cut_lineage(catalog.partitions(spark, database))
    # Made above for this call; the tables are external, so their files stay.
    spark.sql(f"DROP DATABASE `{database}` CASCADE")
    return found


def late_run_backfill(spark: SparkSession, folder: str, late: dt.date | None = None) -> DataFrame:
    """A lake built without one run, into which that run then comes late, twice; the rankings it holds at the end.

    ``late`` is the run's ingestion date, by default the middle one. Every ranking
    from that date on is renewed, so all are as if the run had come on time.
    """
    bronze = inputs.bronze(spark, folder)
    lake = _new_lake(spark, "late-run")
    # One value per run: a few hundred in a year of daily runs.
    dates = sorted(r[0] for r in bronze.select("ingestion_date").distinct().collect())
    late = late or (dates[len(dates) // 2] if dates else None)
    on_time = {d: "run" for d in dates if d != late}
    if on_time:
        versions.write(bronze, lake.runs, BRONZE, on_time)
        replay.refresh_history(spark, lake)
    if late in dates:
        for _ in range(2):
            lk.land_run(bronze.where(F.col("ingestion_date") == F.lit(late)), lake, late, "run")
            replay.refresh_history(spark, lake)
    return lk.read_ranking_lake(spark, lake).select(F.col("ingestion_date").alias("run_date"), *names(RANKING))


def legacy_bars_import(spark: SparkSession, folder: str, load_date: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Backfill of the vendor export into bronze; the accepted rows as stored."""
    lake = _new_lake(spark, "legacy-import")
    stored = jobs.import_vendor_export(spark, lake, inputs.legacy(spark, folder), load_date)
    return stored.select(*names(BRONZE))


def failing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols the provider keeps failing on. Every failed call is stored in the lake, by run, with its whole text."""
    attempts = inputs.fetch_attempts(spark, folder)
    # A run's calls lie under the date it started on; there is one row per run.
    started = attempts.groupBy("run_id").agg(F.to_date(F.min("requested_at")).alias("ingestion_date"))
    failed = attempts.where("outcome <> 'ok'").join(F.broadcast(started), "run_id").withColumn(versions.STATE, F.col("run_id").cast("string"))
    versions.write(failed, _new_lake(spark, "failing-symbols").failed_calls, FAILED_CALLS, None)
    return analysis.failing_symbols(attempts)


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed scheduler runs replayed with the vendor export as provider.

    A replay whose six-month window holds no export rows fails at the fetch
    step: it writes its failure report and raises. The reports of those
    replays are read back.
    """
    failed = (
        inputs.scheduler_runs(spark, folder)
        .where(F.col("state") == "failed")
        .select("logical_date", "started_at")
        .orderBy("started_at")
        .collect()
    )
    lake = _new_lake(spark, "failure-report")
    export, watchlist = inputs.legacy(spark, folder), inputs.watchlist(spark, folder)
    for run in failed:
        # Collected timestamps are naive, in the local time of this process.
        started_at = run["started_at"].astimezone(dt.timezone.utc)
        try:
            jobs.bronze_job(spark, lake, export, watchlist, run["logical_date"], started_at)
        except NoDataFetched:
            pass
    schema = T.StructType.fromDDL(jobs.FAILURE_REPORT_SCHEMA)
    reports = lk.read_reports(spark, lake, "bronze", schema)
    return reports.where(F.col("pipeline_status") == "FAILED")
