"""Streaming reads of bronze files and exactly-once landing into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.schemas import BRONZE, with_partition
from marketlake.sources import lake as lk
from marketlake.sources.tables import align


def read_bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze files arriving under ``path`` as a stream, aligned to the bronze schema.

    The file schema is taken from the files present (metadata only); NaN
    closes become NULL.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return align(reader.parquet(path), with_partition(BRONZE), nan_to_null=["close"])


def land_bronze(stream: DataFrame, lake: lk.Lake, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream to the lake's streamed bronze rows, partitioned by ingestion_date.

    The file sink commits each micro-batch in its metadata log together with
    the checkpointed source offsets, so a restart neither loses nor repeats
    rows; readers of the folder see only committed files.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingestion_date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(lake.streamed_bronze)
