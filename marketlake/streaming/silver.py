"""Continuously maintained silver and gold views of a bronze stream.

State per bar key lives in Spark's state store: a streaming aggregation
keeps each (symbol, trade_date)'s best observation under the same order as
the batch dedup, so late or older rows never displace better ones and
arrival order does not matter. Every micro-batch's changed keys are written
to an update log, one folder per batch id; a replayed batch rewrites its own
folder, and readers resolve the log by taking each key's best row, so the
table is exactly-once despite at-least-once batch execution.

Downstream refreshes (the latest snapshot of the symbols a batch touched,
alerts after each run, per-run reports) run inside ``foreachBatch`` and
write with partition overwrite, so they are idempotent too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import alerts as al
from marketlake.operators import history, quality
from marketlake.operators.bars import KEYS, dedup_bars, preference, project_bars
from marketlake.operators.features import snapshot_from_bars
from marketlake.schemas import BARS, FEATURES, with_partition
from marketlake.sources import fs
from marketlake.sources import lake as lk

EPOCH = "batch_id"


def _prior_run():
    """Run date standing for "every earlier run" when a batch is replayed on top of them."""
    return F.lit("0001-01-01").cast("date")


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def best_bar_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each bar key's best observation so far (update mode)."""
    bars = project_bars(stream)
    best = bars.groupBy(*KEYS).agg(F.max(preference()).alias("_best"))
    return best.select(
        *KEYS,
        F.col("_best.close").alias("close"),
        F.col("_best.volume").alias("volume"),
        F.col("_best.ingestion_timestamp").alias("ingestion_timestamp"),
    )


def write_updates(updates: DataFrame, log_path: str, batch_id: int) -> None:
    """Store one batch's changed keys under its own folder (replays overwrite it)."""
    updates.hint("rebalance").write.mode("overwrite").parquet(f"{log_path}/{EPOCH}={batch_id}")


BASE = "upto_batch"


def _bases(spark: SparkSession, log_path: str) -> list[int]:
    """Committed compactions of the log: batch ids they cover, ascending."""
    out = []
    for name in fs.child_dirs(spark, f"{log_path}_compacted"):
        if name.startswith(f"{BASE}=") and fs.exists(spark, f"{log_path}_compacted/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_bars(spark: SparkSession, log_path: str, before_batch: int | None = None) -> DataFrame:
    """The maintained bar table: the update log resolved to each key's best row.

    Reads the newest compaction that covers only batches before
    ``before_batch`` (if any), plus the batches logged after it.
    """
    if not fs.exists(spark, log_path):
        return spark.createDataFrame([], BARS)
    usable = [b for b in _bases(spark, log_path) if before_batch is None or b < before_batch]
    log = spark.read.schema(_with_epoch(BARS)).parquet(log_path)
    if before_batch is not None:
        log = log.where(F.col(EPOCH) < before_batch)
    if usable:
        base = spark.read.schema(BARS).parquet(f"{log_path}_compacted/{BASE}={usable[-1]}")
        log = base.unionByName(log.where(F.col(EPOCH) > usable[-1]).drop(EPOCH))
    else:
        log = log.drop(EPOCH)
    return dedup_bars(log)


def compact(spark: SparkSession, log_path: str, upto_batch: int) -> None:
    """Write the table as of ``upto_batch`` as a committed base for later reads."""
    table = read_bars(spark, log_path, before_batch=upto_batch + 1)
    table.hint("rebalance").write.mode("overwrite").parquet(f"{log_path}_compacted/{BASE}={upto_batch}")


def write_and_compact(updates: DataFrame, log_path: str, batch_id: int, compact_every: int) -> None:
    write_updates(updates, log_path, batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        compact(updates.sparkSession, log_path, batch_id)


def _start(updates: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COMPACT_EVERY = 20


def maintain_bars(
    stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the deduplicated bar table current as bronze rows stream in.

    Every ``compact_every`` batches the log is compacted into a base, so
    readers scan one base plus the recent batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_and_compact(batch, log_path, batch_id, compact_every)

    return _start(best_bar_updates(stream), checkpoint, handle, available_now)


def maintain_snapshot(
    stream: DataFrame,
    log_path: str,
    snapshot_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep each symbol's latest feature row current.

    After a batch's updates are logged, the snapshot rows of the symbols it
    touched are recomputed from their full resolved series (so a late bar in
    the middle of a series updates every later feature) and written under the
    batch id; the newest batch's row per symbol is the current snapshot.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_and_compact(batch, log_path, batch_id, compact_every)
        touched = batch.select("symbol").distinct()
        bars = read_bars(spark, log_path)
        series = bars.join(touched, on=bars["symbol"].eqNullSafe(touched["symbol"]), how="left_semi")
        snapshot_from_bars(series).write.mode("overwrite").parquet(f"{snapshot_path}/{EPOCH}={batch_id}")

    return _start(best_bar_updates(stream), checkpoint, handle, available_now)


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current snapshot: per symbol, the row from the newest batch that touched it."""
    if not fs.exists(spark, snapshot_path):
        return spark.createDataFrame([], FEATURES)
    rows = spark.read.schema(_with_epoch(FEATURES)).parquet(snapshot_path)
    cols = [c for c in FEATURES.fieldNames() if c != "symbol"]
    newest = rows.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col(EPOCH)).alias("_row"))
    return newest.select("symbol", *[F.col(f"_row.{c}").alias(c) for c in cols])


def maintain_alerts(
    stream: DataFrame,
    log_path: str,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """After each arriving run D, raise the alert rules on the snapshot as of D.

    Runs arrive in ascending order. The bars already maintained stand for all
    earlier runs; the batch's own runs are replayed on top of them, each as
    of its date, with the set-based run replay. Alerts go to partition
    ``run_date = D`` by overwrite, so a restarted batch never emits a run's
    alerts twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = read_bars(spark, log_path, before_batch=batch_id).select(
            "symbol", F.col("trade_date").alias("date"), "close", "volume", "ingestion_timestamp",
            _prior_run().alias("ingestion_date"),
        )
        rows = prior.unionByName(batch.select(*prior.columns))
        snaps = history.snapshot_history(rows).where(F.col("run_date") != _prior_run())
        alerts = al.raise_alerts(snaps, keep=["run_date"])
        (
            alerts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(alerts_path)
        )
        write_and_compact(best_bar_updates_batch(batch), log_path, batch_id, compact_every)

    return _start_append(stream, checkpoint, handle, available_now)


def best_bar_updates_batch(batch: DataFrame) -> DataFrame:
    """The batch's own best row per key (merged with the log on read).

    Rows are shuffled before they are reduced, so that no task sorts a whole file split.
    """
    return dedup_bars(project_bars(batch).repartition(*KEYS))


def _start_append(stream: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    from marketlake.schemas import ALERTS

    schema = with_partition(ALERTS, "run_date")
    if not fs.exists(spark, alerts_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(alerts_path)
    return rows.select("run_date", *ALERTS.fieldNames())


def maintain_bronze_reports(
    stream: DataFrame, watchlist: DataFrame, lake: lk.Lake, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One bronze quality report per arriving ingestion run, stored under its date.

    Each run arrives complete in one batch; a batch holding several runs
    reports each on its own. Reports replace their date's partition, so a
    replayed batch leaves one report per run.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The run dates of one batch: a handful of values.
        dates = sorted(r[0] for r in batch.select("ingestion_date").distinct().collect() if r[0] is not None)
        if not dates:
            return
        reports = quality.bronze_reports_by_run(batch, watchlist, dates)
        (
            reports.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy("ingestion_date")
            .json(lake.validation("bronze"))
        )

    return _start_append(stream, checkpoint, handle, available_now)
