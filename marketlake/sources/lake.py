"""The bronze / silver / gold Parquet lake.

Layout under a root folder (any Hadoop path)::

    bronze/runs/...                             every fetched bar, per run
    bronze/failed_calls/...                     provider calls that brought no bars, per run
    bronze/data/ingestion_date=D/...            bars appended in bulk
    bronze/streamed/ingestion_date=D/...        bars landed by streams
    silver/data/...                             each symbol's latest feature row
    silver/run_tails/...                        the newest bars of each run, from which snapshots are replayed
    gold/data/asset_ranking/...
    gold/data/market_alerts/...
    <layer>/validation/ingestion_date=D/...     quality reports, JSON lines

Datasets are cast to their declared schema on write and read back with it, so
an empty dataset reads as zero rows with the full schema.

Runs, snapshots, rankings and alerts are stored in versions (see
``sources.versions``): a rerun takes the place of what it stored before, and of
nothing else. A run's ``state`` is its name; that of a snapshot and of gold names
the bronze rows behind them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import ALERTS, BRONZE, FAILED_CALLS, FEATURES, PARTITION_COLUMN, RANKING, with_partition
from marketlake.sources import fs, versions
from marketlake.sources.tables import align


@dataclass(frozen=True)
class Lake:
    root: str

    def data(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/data"

    @property
    def bronze(self) -> str:
        return self.data("bronze")

    @property
    def runs(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/runs"

    @property
    def failed_calls(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/failed_calls"

    @property
    def streamed_bronze(self) -> str:
        """Streams land apart: a folder with a stream's log shows readers nothing but that stream's files."""
        return f"{self.root.rstrip('/')}/bronze/streamed"

    @property
    def silver(self) -> str:
        return self.data("silver")

    @property
    def run_tails(self) -> str:
        return f"{self.root.rstrip('/')}/silver/run_tails"

    @property
    def ranking(self) -> str:
        return f"{self.data('gold')}/asset_ranking"

    @property
    def alerts(self) -> str:
        return f"{self.data('gold')}/market_alerts"

    def validation(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/validation"


def utc_date(ts: dt.datetime) -> dt.date:
    """UTC calendar date of an instant; naive values are taken as UTC."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def append_partition(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    run_date: dt.date | None = None,
    partition: str = PARTITION_COLUMN,
) -> None:
    """Append ``df`` cast to ``schema``, partitioned by ``partition``.

    With ``run_date`` every row goes under that partition value; otherwise
    ``df`` must carry the partition column. Rows are rebalanced by date first, so
    a large date is written by many tasks and a small one into few files.
    """
    if run_date is not None:
        out = align(df, schema).withColumn(partition, F.lit(run_date).cast("date"))
    else:
        out = align(df, with_partition(schema, partition))
    out.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def read_dataset(
    spark: SparkSession, path: str, schema: T.StructType, partition: str = PARTITION_COLUMN
) -> DataFrame:
    """A lake dataset with its declared schema plus the partition column."""
    full = with_partition(schema, partition)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def run_name(started: dt.datetime) -> str:
    """A run's name: its start in microseconds since 1970 (UTC)."""
    if started.tzinfo is None:
        started = started.replace(tzinfo=dt.timezone.utc)
    return str((started - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))


def land_run(df: DataFrame, lake: Lake, run_date: dt.date, run: str) -> None:
    """Store a run's bronze rows in place of those it landed before, if any.

    A name with a dash (``<run>-<part>``) adds a part to a run; landing the whole run later replaces its parts too.
    """
    versions.write(df, lake.runs, BRONZE, {run_date: run})


def landed_runs(spark: SparkSession, lake: Lake) -> list[versions.Part]:
    """The partitions that hold the runs as they were last landed."""
    last = {(p.date, p.state): p for p in versions.parts(spark, lake.runs)}
    return [p for p in last.values() if p.version >= last.get((p.date, p.state.split("-")[0]), p).version]


def read_run(spark: SparkSession, lake: Lake, run_date: dt.date, run: str) -> DataFrame:
    """The rows of one landed run, its parts left out."""
    return versions.read(spark, lake.runs, [p for p in landed_runs(spark, lake) if (p.date, p.state) == (run_date, run)], BRONZE)


def read_bronze_lake(spark: SparkSession, lake: Lake, dates: list[dt.date] | None = None) -> DataFrame:
    """All bronze rows (of ``dates``, if given): landed runs, bulk appends and streams.

    Appended rows with the start time of a run that was landed whole are that run's
    earlier, perhaps partial, try and don't count.
    """
    runs = [p for p in landed_runs(spark, lake) if dates is None or p.date in dates]
    loose = read_dataset(spark, lake.bronze, BRONZE).union(read_dataset(spark, lake.streamed_bronze, BRONZE))
    if dates is not None:
        loose = loose.where(F.col(PARTITION_COLUMN).isin(*dates))
    whole = [int(p.state) for p in runs if p.state.isdigit()]
    if whole:
        loose = loose.where(~F.coalesce(F.unix_micros("ingestion_timestamp").isin(*whole), F.lit(False)))
    return versions.read(spark, lake.runs, runs, BRONZE).union(loose)


def bronze_states(spark: SparkSession, lake: Lake) -> dict[dt.date, str]:
    """For each ingestion date a name of its stored files, which changes when rows arrive or are replaced."""
    files: dict[dt.date, list[str]] = {}
    for p in landed_runs(spark, lake):
        files.setdefault(p.date, []).append(f"{p.version} {p.state}")
    for folder in (lake.bronze, lake.streamed_bronze):
        for path in fs.glob(spark, f"{folder}/{PARTITION_COLUMN}=*/*.parquet"):
            date, name = path.split("/")[-2:]
            files.setdefault(dt.date.fromisoformat(date.split("=")[1]), []).append(name)
    return {date: versions.digest(sorted(found)) for date, found in sorted(files.items())}


def _read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return versions.read(spark, path, versions.newest(versions.parts(spark, path)).values(), schema)


def read_silver_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every date's snapshot, as last stored."""
    return _read_newest(spark, lake.silver, FEATURES)


def read_ranking_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every date's ranking, as last stored."""
    return _read_newest(spark, lake.ranking, RANKING)


def store_gold(ranking: DataFrame, alerts: DataFrame, lake: Lake, states: dict[dt.date, str]) -> None:
    """Store rankings and alerts of the same dates as one version."""
    # The ranking comes last: with it, readers turn to this version.
    version = versions.write(alerts, lake.alerts, ALERTS, states)
    versions.write(ranking, lake.ranking, RANKING, states, version)


def alert_parts(spark: SparkSession, lake: Lake) -> list[versions.Part]:
    """The alerts stored with each date's newest ranking: there may be none."""
    ranked = versions.newest(versions.parts(spark, lake.ranking))
    return [p for p in versions.parts(spark, lake.alerts) if p.date in ranked and p.version == ranked[p.date].version]


def read_alerts_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every date's alerts, as stored with its newest ranking."""
    return versions.read(spark, lake.alerts, alert_parts(spark, lake), ALERTS)


def write_report(report: DataFrame, lake: Lake, layer: str, run_date: dt.date) -> str:
    """Store a one-row report as JSON lines under ``<layer>/validation``.

    NULL fields are written as ``null`` rather than dropped. Returns the folder.
    """
    path = lake.validation(layer)
    (
        report.withColumn(PARTITION_COLUMN, F.lit(run_date).cast("date"))
        .coalesce(1)
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path


def read_failed_calls(spark: SparkSession, lake: Lake) -> DataFrame:
    """The failed provider calls of every run, as last stored."""
    last = {(p.date, p.state): p for p in versions.parts(spark, lake.failed_calls)}
    return versions.read(spark, lake.failed_calls, last.values(), FAILED_CALLS)


def stored_report(report: DataFrame, lake: Lake, layer: str, run_date: dt.date) -> DataFrame:
    """``report`` as read back from its JSON document."""
    write_report(report, lake, layer, run_date)
    return read_reports(report.sparkSession, lake, layer, report.schema).select(*report.columns)


def read_reports(spark: SparkSession, lake: Lake, layer: str, schema: T.StructType) -> DataFrame:
    """Reports of a layer, parsed with the report's own schema."""
    full = with_partition(T.StructType([f for f in schema.fields if f.name != PARTITION_COLUMN]))
    path = lake.validation(layer)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).json(path)
