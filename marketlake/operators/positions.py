"""Exact 1..N row positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order keys (range
bounds come from sampling, so the sorted copy is checkpointed once and never
recomputed differently), each row gets its index inside its partition, and a
small table of per-partition counts supplies the offset of every partition.

With ``within`` columns the positions restart for every group, like
``row_number()`` over ``Window.partitionBy(within)``, but a group may span
many partitions, so a few huge groups (two markets, one run holding most
rows) do not end up in one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import cut_lineage

# The offsets table has at most (partitions + groups) rows; it is broadcast
# only when its measured row count stays under this bound.
BROADCAST_MAX_ROWS = 200_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, on=cond, how="inner")
    return joined.drop(*[right[k] for k in keys])


def row_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    within: list[str] | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``name``: 1-based position in ``order`` (restarting per ``within`` group)."""
    within = within or []
    sort_keys = [F.col(c).asc_nulls_last() for c in within] + list(order)
    ordered = cut_lineage(df.orderBy(*sort_keys))
    pid = F.spark_partition_id()
    tagged = ordered.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)).alias("_idx"),
    )
    counts = tagged.groupBy("_pid", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(
        counts.select("_pid", *within, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    if offsets.count() <= broadcast_max_rows:
        offsets = F.broadcast(offsets)
    joined = _null_safe_join(tagged, offsets, ["_pid", *within])
    position = (F.col("_idx") - F.col("_first") + F.col("_before") + F.lit(1)).cast("bigint")
    return joined.withColumn(name, position).drop("_pid", "_idx", "_first", "_before")
