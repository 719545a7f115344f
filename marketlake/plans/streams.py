"""Streaming jobs over a folder of tables: price_bars is read as a stream.

Each function starts its query with an available-now trigger (process what
has arrived, then stop), waits for it, and reads the maintained result back.
Checkpoints and outputs go to a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import BRONZE_REPORT_SCHEMA
from marketlake.plans import inputs
from marketlake.schemas import with_partition
from marketlake.session import work_folder
from marketlake.sources import fs
from marketlake.sources import lake as lk
from marketlake.streaming import bronze as sb
from marketlake.streaming import silver as ss


def _source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """price_bars files in ``folder`` (``price_bars*.parquet``) as a file stream."""
    return sb.read_bronze_stream(spark, f"{folder.rstrip('/')}/price_bars*.parquet", max_files_per_trigger)


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "stream-bronze")
    lake = lk.Lake(f"{root}/lake")
    sb.land_bronze(_source(spark, folder), lake, f"{root}/checkpoint").awaitTermination()
    return lk.read_bronze_lake(spark, lake)


def stream_dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "stream-dedup")
    ss.maintain_bars(_source(spark, folder), f"{root}/bars", f"{root}/checkpoint").awaitTermination()
    return ss.read_bars(spark, f"{root}/bars")


def stream_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "stream-snapshot")
    ss.maintain_snapshot(
        _source(spark, folder), f"{root}/bars", f"{root}/snapshot", f"{root}/checkpoint"
    ).awaitTermination()
    return ss.read_snapshot(spark, f"{root}/snapshot")


def stream_market_alerts(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "stream-alerts")
    ss.maintain_alerts(_source(spark, folder), f"{root}/bars", f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return ss.read_alerts(spark, f"{root}/alerts")


def stream_bronze_report(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "stream-report")
    lake = lk.Lake(f"{root}/lake")
    ss.maintain_bronze_reports(
        _source(spark, folder), inputs.watchlist(spark, folder), lake, f"{root}/checkpoint"
    ).awaitTermination()
    schema = with_partition(BRONZE_REPORT_SCHEMA)
    path = lake.validation("bronze")
    reports = spark.read.schema(schema).json(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)
    return reports.select(F.col("ingestion_date"), *BRONZE_REPORT_SCHEMA.fieldNames())
