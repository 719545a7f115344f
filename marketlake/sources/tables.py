"""Readers of the pipeline's input tables.

Every reader takes explicit paths. Values are aligned by column name to the
declared schema; NaN prices become NULL on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import clean_double, round_to_long
from marketlake.schemas import BRONZE, PARTITION_COLUMN, with_partition


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def align(df: DataFrame, schema: T.StructType, nan_to_null: bool | list[str] = False) -> DataFrame:
    """Select ``schema``'s columns by name, casting; absent columns are NULL.

    A floating volume is rounded to the nearest integer, so files written by
    other tools widen into the declared types instead of failing.
    ``nan_to_null`` names the double columns whose NaN becomes NULL (``True``:
    all of them); other values are copied unchanged.
    """
    present = set(df.columns)
    doubles = {f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)}
    cleaned = doubles if nan_to_null is True else set(nan_to_null or [])
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = df.schema[field.name].dataType
        c = F.col(field.name)
        if field.name in cleaned:
            c = clean_double(c)
        elif isinstance(field.dataType, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = round_to_long(c)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_bronze(spark: SparkSession, *paths: str) -> DataFrame:
    """The bronze lake: every row of every given source, aligned by name.

    Each source is read on its own and cast to the bronze schema before the
    union, which widens drifting types (an integer volume in one file, a
    double in another) where a merged Parquet schema would fail. A NaN close
    becomes NULL; every other value is kept as stored.
    """
    schema = with_partition(BRONZE)
    frames = [align(spark.read.parquet(p), schema, nan_to_null=["close"]) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("symbol").cast("string"), F.col("market").cast("string"))


def read_scheduler_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_fetch_attempts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def expected_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct non-NULL watchlist symbols, compared exactly."""
    return watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct()


__all__ = [
    "PARTITION_COLUMN",
    "align",
    "expected_symbols",
    "read_bronze",
    "read_fetch_attempts",
    "read_legacy",
    "read_scheduler_runs",
    "read_watchlist",
    "table_path",
]
