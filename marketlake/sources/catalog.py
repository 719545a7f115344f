"""External catalog tables over the gold datasets and their partition refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.schemas import ALERTS, PARTITION_COLUMN, RANKING
from marketlake.sources import versions
from marketlake.sources.lake import Lake, alert_parts

DEFAULT_DATABASE = "market_gold"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def gold_tables(lake: Lake) -> dict[str, tuple[str, T.StructType]]:
    return {"asset_ranking": (lake.ranking, RANKING), "market_alerts": (lake.alerts, ALERTS)}


def register_gold_tables(spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE) -> list[str]:
    """Create the two partitioned external tables if they are not registered yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, (path, schema) in gold_tables(lake).items():
        full = f"`{database}`.`{name}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}, `{PARTITION_COLUMN}` date) "
            f"USING parquet PARTITIONED BY (`{PARTITION_COLUMN}`) LOCATION '{path}'"
        )
        names.append(f"{database}.{name}")
    return names


def _lake(spark: SparkSession, database: str) -> Lake:
    """The lake that the registered tables read."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`asset_ranking`")
    ranking = about.where("col_name = 'Location'").first()["data_type"]
    return Lake(ranking.removesuffix("/gold/data/asset_ranking"))


def recover_partitions(spark: SparkSession, database: str = DEFAULT_DATABASE) -> list[str]:
    """Point each date's partition of both gold tables to the newest rows stored for it.

    So a table shows what the lake's own readers show, also after a rerun. Raises
    if either table is missing, so a failed refresh is never silent.
    """
    lake = _lake(spark, database)
    newest = {
        "asset_ranking": list(versions.newest(versions.parts(spark, lake.ranking)).values()),
        "market_alerts": alert_parts(spark, lake),
    }
    done = []
    for name, parts in newest.items():
        table = f"`{database}`.`{name}`"
        known = {r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for part in parts:
            partition = f"PARTITION (`{PARTITION_COLUMN}` = '{part.date}')"
            if part.date.isoformat() in known:
                spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{part.folder}'")
            else:
                spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{part.folder}'")
        # A rerun may raise no alerts where the try before did.
        for date in known - {p.date.isoformat() for p in parts}:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (`{PARTITION_COLUMN}` = '{date}')")
        spark.catalog.refreshTable(table)
        done.append(f"{database}.{name}")
    return done


def partitions(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """(table_name, partition) for every registered partition of the gold tables."""
    frames = []
    for name in ("asset_ranking", "market_alerts"):
        shown = spark.sql(f"SHOW PARTITIONS `{database}`.`{name}`")
        frames.append(shown.selectExpr(f"'{name}' AS table_name", "partition"))
    return frames[0].unionByName(frames[1])
