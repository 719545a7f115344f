"""Datasets whose partitions are replaced without removing a file.

Every write is a version, a folder of its own::

    <path>/version=<time>/ingestion_date=D/state=<what the rows were made from>/part-...

A version counts once Spark has put its ``_SUCCESS`` marker into the folder, so a
stopped write is never seen. Of each partition the newest version counts. Folder
names tell which that is, and no row of another version is read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import PARTITION_COLUMN, names, with_partition
from marketlake.sources import fs
from marketlake.sources.tables import align

STATE = "state"


class Part(NamedTuple):
    """One partition of one complete version."""

    version: str
    date: dt.date
    state: str
    folder: str


def new_version() -> str:
    """A name that sorts after those given before it."""
    return f"{time.time_ns():020d}"


def digest(values: Iterable[str]) -> str:
    """A short name for a list of values."""
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:20]


def write(df: DataFrame, path: str, schema: T.StructType, states: dict[dt.date, str] | None, version: str | None = None) -> str:
    """Store ``df`` as a version with the dates in ``states``, and their states.

    Rows go under their own partition column; without one, all go under the only
    date. Dates without rows keep their earlier version. Without ``states``, ``df``
    carries them too.
    """
    version = version or new_version()
    if states is None:
        out = align(df, T.StructType([*with_partition(schema).fields, T.StructField(STATE, T.StringType())]))
    elif PARTITION_COLUMN in df.columns:
        # One row per date, listed by the caller.
        known = df.sparkSession.createDataFrame(list(states.items()), f"{PARTITION_COLUMN} date, {STATE} string")
        out = align(df, with_partition(schema)).join(F.broadcast(known), PARTITION_COLUMN)
    else:
        ((date, state),) = states.items()
        out = align(df, schema).withColumns({PARTITION_COLUMN: F.lit(date).cast("date"), STATE: F.lit(state)})
    out.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN, STATE).parquet(f"{path}/version={version}")
    return version


def parts(spark: SparkSession, path: str) -> list[Part]:
    """The partitions of all complete versions, oldest version first."""
    complete = {marker.split("/")[-2] for marker in fs.glob(spark, f"{path}/version=*/_SUCCESS")}
    found = []
    for folder in fs.glob(spark, f"{path}/version=*/{PARTITION_COLUMN}=*/{STATE}=*"):
        version, date, state = folder.split("/")[-3:]
        if version in complete:
            found.append(Part(*(x.split("=", 1)[1] for x in (version, date, state)), folder))
    return sorted(p._replace(date=dt.date.fromisoformat(p.date)) for p in found)


def newest(found: list[Part]) -> dict[dt.date, Part]:
    """The newest version of each date."""
    return {p.date: p for p in found}


def read(spark: SparkSession, path: str, chosen: Iterable[Part], schema: T.StructType) -> DataFrame:
    """The rows of the ``chosen`` partitions, with the partition column."""
    full = with_partition(schema)
    folders = [p.folder for p in chosen]
    if not folders:
        return spark.createDataFrame([], full)
    base = folders[0].rsplit("/", 3)[0]
    return spark.read.schema(full).option("basePath", base).parquet(*folders).select(*names(full))
