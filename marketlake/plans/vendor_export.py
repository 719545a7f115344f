"""Vendor-export and schema queries over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.functions import normalize_name
from marketlake.plans import inputs
from marketlake.sources import tables, vendor

DEFAULT_AS_OF = dt.date(2026, 3, 13)

_HEADER = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)


def header_mapping(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position, stored name, normalised name (metadata only)."""
    rows = [(i, c, normalize_name(c)) for i, c in enumerate(df.columns, start=1)]
    return df.sparkSession.createDataFrame(rows, _HEADER)


def describe(df: DataFrame) -> DataFrame:
    """Column positions, names and Spark simple type names; reads no data."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return header_mapping(inputs.legacy(spark, folder))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required bronze columns the normalised vendor export lacks, in the required order."""
    normalized = vendor.normalize_columns(inputs.legacy(spark, folder)).columns
    return spark.createDataFrame(vendor.missing_required(normalized), "position int, column_name string")


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    return describe(spark.read.parquet(tables.table_path(folder, "price_bars")))


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    return vendor.coerce_dates(inputs.legacy(spark, folder))


def fetch_history(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    bars = vendor.fetch_history(inputs.legacy(spark, folder), inputs.watchlist(spark, folder), as_of)
    return vendor.require_rows(bars)


def scan_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """price_bars and the vendor export read together, aligned by column name."""
    lake = inputs.bronze(spark, folder)
    export = tables.align(vendor.to_bronze(inputs.legacy(spark, folder)), lake.schema)
    return lake.unionByName(export)
