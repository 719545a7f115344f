"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that must cut lineage (for example the distributed global rank, whose
range partitioning is sampled and must not be recomputed differently) use
reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Scratch lakes of self-contained runs go under the
same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context once.

    It is read from the context, then from ``spark.checkpoint.dir``. Only a
    local-mode session with neither gets a private temporary folder; on a
    cluster a missing setting is an error, because executor-local folders
    do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="marketlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one self-contained run, under the shared work root."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame over the saved copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of bronze Parquet.

    Shuffle partitions start at one per ``target_partition_bytes`` of input, so
    each stays of that size however large the input is; raise the target, and
    the executors' memory, where there would be too many to track. AQE
    coalesces partitions where the data is smaller still (after bar
    resolution, per-symbol series) and splits skewed ones; broadcasts stay
    under an explicit size bound.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
