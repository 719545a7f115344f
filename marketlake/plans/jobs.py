"""The daily layer jobs: bronze ingestion, silver build, gold build, refresh.

Each job takes the lake, its inputs and one injected run time ``run_ts``
(UTC); every dataset and report of the run lands in partition
``ingestion_date = UTC date of run_ts``. A job names the step it is in; on
any error it writes a short failure report naming that step and then
re-raises, so a scheduler's retry fires. A failure while writing that
report never hides the original error. Quality reports are written after
the data and gate nothing; they are returned so callers can gate.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import features as feat
from marketlake.operators import quality, ranking
from marketlake.operators.bars import resolve_bars
from marketlake.plans import replay
from marketlake.schemas import FAILED_CALLS, FEATURES
from marketlake.session import cut_lineage
from marketlake.sources import catalog, vendor, versions
from marketlake.sources import lake as lk

log = logging.getLogger(__name__)

PIPELINE = "market_data_pipeline"


@dataclass
class Run:
    """One layer run: where it writes, when it started, which step it is in."""

    spark: SparkSession
    lake: lk.Lake
    layer: str
    run_ts: dt.datetime
    pipeline: str = PIPELINE
    step: str = "start"
    started: float = field(default_factory=time.monotonic)
    tried_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @property
    def run_date(self) -> dt.date:
        return lk.utc_date(self.run_ts)

    def metadata(self, status: str) -> list:
        return [
            F.lit(self.pipeline).alias("pipeline"),
            F.lit(self.run_ts.isoformat()).alias("execution_timestamp"),
            F.lit(self.step).alias("current_step"),
            F.lit(status).alias("pipeline_status"),
            F.lit(round(time.monotonic() - self.started, 3)).alias("ingestion_duration_seconds"),
        ]

    def write_report(self, report: DataFrame, **tables: DataFrame) -> DataFrame:
        """Store the report, with the schemas of the ``tables`` it is about.

        The data is stored by now, so a failure here is logged and does not fail the job.
        """
        full = report.select(*self.metadata("SUCCESS"), "*", quality.describe_tables(tables))
        try:
            lk.write_report(full, self.lake, self.layer, self.run_date)
        except Exception:
            log.exception("could not write the report of the %s run", self.layer)
        return report

    def write_failure(self, error: BaseException) -> None:
        failure = failure_report(self.spark, self.layer, self.step, self.run_ts, error, self.pipeline)
        lk.write_report(failure, self.lake, self.layer, self.run_date)


FAILURE_REPORT_SCHEMA = (
    "pipeline string, layer string, execution_timestamp string, current_step string, "
    "pipeline_status string, status string, error string"
)


def failure_report(
    spark: SparkSession,
    layer: str,
    step: str,
    run_ts: dt.datetime,
    error: BaseException | str,
    pipeline: str = PIPELINE,
) -> DataFrame:
    """The short report of a failed layer run, naming the step that failed."""
    message = error if isinstance(error, str) else f"{type(error).__name__}: {error}"
    row = (pipeline, layer, run_ts.isoformat(), step, "FAILED", "FAILED", message)
    return spark.createDataFrame([row], FAILURE_REPORT_SCHEMA)


def _guarded(run: Run, body: Callable[[Run], DataFrame]) -> DataFrame:
    try:
        return body(run)
    except Exception as error:
        try:
            run.write_failure(error)
        except Exception:
            log.exception("could not write the failure report of the %s run", run.layer)
        raise


def bronze_job(
    spark: SparkSession,
    lake: lk.Lake,
    export: DataFrame | None,
    watchlist: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    fetch: Callable[[DataFrame, dt.date], DataFrame | tuple[DataFrame, DataFrame]] | None = None,
) -> DataFrame:
    """Fetch six months up to ``as_of`` for the watchlist, stamp, store, report.

    Bars come from the vendor ``export``, or from ``fetch(watchlist, as_of)``
    when given (for example ``provider.fetch_from_provider`` bound to a quote
    provider). ``fetch`` may return a pair, as ``provider.split_fetch`` does: the
    error rows are then stored beside the batch, also when no symbol returned data. Returns the batch as stored.
    Raises ``NoDataFetched`` (after writing a failure report) when no symbol
    returned data; nothing is written then.
    """

    def body(run: Run) -> DataFrame:
        run.step = "fetch bars"
        if fetch is not None:
            fetched = fetch(watchlist, as_of)
            if isinstance(fetched, tuple):
                fetched, errors = fetched
                store_failed_calls(errors.select("symbol", F.lit("error").alias("outcome"), F.col("error").alias("error_text")), lake, run_ts)
        else:
            fetched = vendor.fetch_history(export, watchlist, as_of)
        batch = fetched.withColumn("ingestion_timestamp", F.lit(run_ts).cast("timestamp"))
        # The fetch is materialised once, reliably, so that the write and the
        # report see the same rows even if an executor is lost and a provider
        # would answer differently when called again.
        batch = cut_lineage(batch)
        vendor.require_rows(batch)
        run.step = "store bronze rows"
        name = lk.run_name(run_ts)
        if fetch is None and lk.read_run(spark, lake, run.run_date, name).isEmpty():
            # Export rows of requested symbols whose date text cannot be parsed.
            _quarantine_unparseable(export, watchlist, lake, run.run_date)
        # A rerun of the same run takes the place of what the earlier try stored.
        lk.land_run(batch, lake, run.run_date, name)
        run.write_report(quality.bronze_report(batch, watchlist), price_bars=batch)
        return lk.read_run(spark, lake, run.run_date, name)

    return _guarded(Run(spark, lake, "bronze", run_ts), body)


def store_failed_calls(calls: DataFrame, lake: lk.Lake, run_ts: dt.datetime) -> None:
    """Keep a run's failed provider calls, with their whole error texts, beside its bronze batch."""
    timed = calls if "requested_at" in calls.columns else calls.withColumn("requested_at", F.lit(run_ts).cast("timestamp"))
    versions.write(timed, lake.failed_calls, FAILED_CALLS, {lk.utc_date(run_ts): lk.run_name(run_ts)})


def _quarantine_unparseable(export: DataFrame, watchlist: DataFrame, lake: lk.Lake, run_date: dt.date) -> None:
    """Set aside the requested symbols' rows whose date text cannot be parsed."""
    _, quarantined = vendor.split_by_date_validity(export)
    requested = quarantined.join(
        watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct(), on="symbol", how="left_semi"
    )
    (
        requested.withColumn("ingestion_date", F.lit(run_date).cast("date"))
        .write.mode("append").partitionBy("ingestion_date").parquet(f"{lake.root.rstrip('/')}/bronze/quarantine")
    )


def finish_stopped_run(
    spark: SparkSession,
    lake: lk.Lake,
    export: DataFrame,
    owed: DataFrame,
    started_at: dt.datetime,
    logical_date: dt.date,
) -> DataFrame:
    """Fetch the symbols a stopped run still owes and append them as that run.

    The rows carry the stopped run's own start time as ingestion_timestamp and
    land in its date partition, so the finished run looks as if it had never
    stopped. ``owed`` has a ``symbol`` column (see restart_stopped_run); asking
    for the same symbols again replaces their rows. Returns the rows stored.
    """
    fetched = vendor.fetch_history(export, owed, logical_date)
    batch = fetched.withColumn("ingestion_timestamp", F.lit(started_at).cast("timestamp"))
    # Symbols in any order, and repeated ones, make the same name.
    symbols = owed.select("symbol").distinct().agg(F.sum(F.xxhash64("symbol").cast("decimal(38, 0)"))).first()[0]
    run_date, name = lk.utc_date(started_at), f"{lk.run_name(started_at)}-{versions.digest([str(symbols)])}"
    lk.land_run(batch, lake, run_date, name)
    return lk.read_run(spark, lake, run_date, name)


def silver_job(
    spark: SparkSession,
    lake: lk.Lake,
    run_ts: dt.datetime,
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate all of bronze, compute features, store each symbol's latest row, report.

    By default the job keeps the resolved bars of the lake's bronze under
    ``silver/bars`` and reads only ingestion dates that are new or have changed.
    Symbols without a bar from those dates keep the row of the snapshot before. With
    ``bronze`` the job resolves those rows instead, all of them.

    A latest row depends on its symbol's 31 newest bars only; those are selected
    per symbol (a top-k that Spark also applies before the shuffle). The report
    reads the resolved bars, which carry every column it checks. Returns the
    snapshot as stored for this run.
    """

    def body(run: Run) -> DataFrame:
        run.step = "read bronze"
        if bronze is not None:
            state, kept, changed = f"given-{lk.run_name(run.tried_at)}", None, None
            resolved = resolve_bars(bronze)
        else:
            store = f"{lake.root.rstrip('/')}/silver/bars"
            states = lk.bronze_states(spark, lake)
            replay.merge_runs(spark, lk.read_bronze_lake(spark, lake), store, states=states)
            state = replay.state_of(states)
            kept, changed = replay.unchanged_rows(spark, lake, store)
            resolved = replay.read_merged(spark, store)
        run.step = "resolve bars"
        # Both the snapshot and the report read the resolved bars.
        bars = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            run.step = "build snapshot"
            if kept is None:
                snapshot = feat.snapshot_from_bars(bars)
            else:
                series = bars.join(changed, bars["symbol"].eqNullSafe(changed["symbol"]), "left_semi")
                snapshot = kept.unionByName(feat.snapshot_from_bars(series))
            run.step = "store snapshot"
            versions.write(snapshot, lake.silver, FEATURES, {run.run_date: state})
            # Resolving bars loses no symbol, so the bars stand for bronze where bronze was not read.
            run.write_report(quality.silver_report(bars if bronze is None else bronze, bars, required=quality.SILVER_METRIC_COLUMNS), market_features=snapshot)
        finally:
            bars.unpersist()
        return stored_snapshot(spark, lake, run.run_date)

    return _guarded(Run(spark, lake, "silver", run_ts), body)


def stored_snapshot(spark: SparkSession, lake: lk.Lake, run_date: dt.date | None = None) -> DataFrame:
    """The silver snapshot of one run date (default: the latest stored).

    Of several tries on one date the newest counts.
    """
    silver = lk.read_silver_lake(spark, lake)
    day = F.lit(run_date) if run_date is not None else silver.agg(F.max("ingestion_date")).scalar()
    return feat.latest_snapshot(silver.where(F.col("ingestion_date") == day).drop("ingestion_date"))


def gold_job(
    spark: SparkSession,
    lake: lk.Lake,
    run_ts: dt.datetime,
    snapshot: DataFrame | None = None,
    scope: str = "latest",
) -> DataFrame:
    """Rank the snapshot and raise alerts; store both under one run date; report.

    ``snapshot`` defaults to silver: ``scope="latest"`` reads the newest
    run's snapshot, ``scope="all"`` every snapshot ever stored (each symbol
    once per run, as a pipeline that never selects a run would). Alerts are
    computed from the snapshot, not from the ranking, and are written even
    when there are none. Returns the ranking as stored for this run.
    """
    if scope not in ("latest", "all"):
        raise ValueError(f"scope must be 'latest' or 'all', not {scope!r}")

    def body(run: Run) -> DataFrame:
        run.step = "read snapshot"
        if snapshot is not None:
            source = snapshot
        elif scope == "all":
            source = lk.read_silver_lake(spark, lake).drop("ingestion_date")
        else:
            source = stored_snapshot(spark, lake)
        # Ranking and alerts both read the snapshot (one row per symbol and
        # run): materialise it once instead of re-deriving it for each.
        source = cut_lineage(source)
        run.step = "rank assets"
        ranked = ranking.asset_ranking(source)
        run.step = "raise alerts"
        alerts = al.raise_alerts(source)
        run.step = "store ranking and alerts"
        silver = versions.newest(versions.parts(spark, lake.silver)).get(run.run_date)
        # With the state of the snapshot behind them, a later refresh knows whether they still hold.
        own = snapshot is None and scope == "latest" and silver is not None
        lk.store_gold(ranked, alerts, lake, {run.run_date: silver.state if own else f"given-{lk.run_name(run.tried_at)}"})
        stored_ranking = lk.read_ranking_lake(spark, lake).where(F.col("ingestion_date") == F.lit(run.run_date))
        stored_alerts = lk.read_alerts_lake(spark, lake).where(F.col("ingestion_date") == F.lit(run.run_date))
        run.write_report(quality.gold_report(stored_ranking, stored_alerts, quality.REQUIRED), asset_ranking=ranked, market_alerts=alerts)
        return stored_ranking

    return _guarded(Run(spark, lake, "gold", run_ts), body)


def lake_refresh(
    spark: SparkSession,
    lake: lk.Lake,
    export: DataFrame,
    watchlist: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    earlier_bronze: DataFrame | None = None,
    database: str = catalog.DEFAULT_DATABASE,
) -> DataFrame:
    """The daily chain for one run: bronze, silver, gold, then catalog refresh.

    ``earlier_bronze`` holds bronze rows kept outside the lake folder (for
    example an existing table), read together with the lake's own bronze.
    Each layer starts only after the previous one succeeded; the first
    failing layer writes its failure report and raises. Returns the ranking
    stored by this run.
    """
    bronze_job(spark, lake, export, watchlist, as_of, run_ts)
    bronze = lk.read_bronze_lake(spark, lake)
    if earlier_bronze is not None:
        bronze = earlier_bronze.unionByName(bronze)
    snapshot = silver_job(spark, lake, run_ts, bronze=bronze)
    stored = gold_job(spark, lake, run_ts, snapshot=snapshot)
    catalog.register_gold_tables(spark, lake, database)
    catalog.recover_partitions(spark, database)
    return stored


def import_vendor_export(
    spark: SparkSession,
    lake: lk.Lake,
    export: DataFrame,
    load_date: dt.date,
) -> DataFrame:
    """Backfill a vendor export into bronze under ``ingestion_date = load_date``.

    Rows whose date text cannot be parsed go, raw and with a reason, to
    ``bronze/quarantine``; accepted rows are stored with no ingestion time,
    since the export carries none, in place of an earlier import on that date. Accepted and quarantined counts are
    recorded as a JSON report under ``bronze/imports``. Returns the accepted
    rows as stored.
    """
    accepted, quarantined = vendor.split_by_date_validity(export)
    quarantine_path = f"{lake.root.rstrip('/')}/bronze/quarantine"
    (
        quarantined.withColumn("ingestion_date", F.lit(load_date).cast("date"))
        .write.mode("append").partitionBy("ingestion_date").parquet(quarantine_path)
    )
    lk.land_run(accepted, lake, load_date, "import")
    stored = lk.read_run(spark, lake, load_date, "import")
    parsed = vendor.with_parsed_dates(export)
    counts = parsed.agg(
        F.count(F.col("date")).alias("accepted_rows"),
        F.sum(F.col("date").isNull().cast("bigint")).alias("quarantined_rows"),
    )
    counts.coalesce(1).write.mode("append").json(f"{lake.root.rstrip('/')}/bronze/imports/ingestion_date={load_date}")
    return stored
