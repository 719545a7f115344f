"""The pipeline's input tables, stored as ``<folder>/<name>.parquet``.

``price_bars`` is the bronze lake so far, ``legacy_bars`` a vendor export
used as quote provider, ``watchlist`` the configured symbols, and
``scheduler_runs`` / ``fetch_attempts`` the scheduler's and the provider's logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources import tables


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_bronze(spark, tables.table_path(folder, "price_bars"))


def legacy(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_legacy(spark, tables.table_path(folder, "legacy_bars"))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_watchlist(spark, tables.table_path(folder, "watchlist"))


def scheduler_runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_scheduler_runs(spark, tables.table_path(folder, "scheduler_runs"))


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_fetch_attempts(spark, tables.table_path(folder, "fetch_attempts"))


def latest_run_date(bronze: DataFrame) -> dt.date:
    """The newest bronze run date; today's UTC date when bronze is empty."""
    latest = bronze.agg(F.max("ingestion_date")).first()[0]
    return latest if latest is not None else dt.datetime.now(dt.timezone.utc).date()
