"""Deals the pairs of large groups over tasks of bounded size.

Members of a group are compared with each other, but only within a band or with
the band below. A group that fits one tile stays together. A larger one is cut
into blocks within each band, and every pair of blocks that may hold a match
meets in one tile. Only members are copied, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

TILES = "array<struct<tile_band:int,i:int,j:int,below:int,upper:boolean>>"
TILE_KEYS = ("tile_band", "i", "j", "below")


def _tile(band: Column, i: Column, j: Column, below: int, upper: Column) -> Column:
    return F.struct(band.alias("tile_band"), i.alias("i"), j.alias("j"), F.lit(below).alias("below"), upper.cast("boolean").alias("upper"))


def deal_tiles(members: DataFrame, group: str, member: str, size: Column, max_bytes: int, max_members: int) -> DataFrame:
    """``members`` with ``tiles``, the tiles each belongs to; ``band`` is used up.

    Where ``upper`` is null, everyone in the tile meets everyone. Elsewhere two
    blocks meet, and the members with ``upper`` meet only those without, so any
    two members meet in one tile at most.
    """
    by_band = members.groupBy(group, "band").agg(F.sum(size).alias("bytes"), F.count("*").alias("members"))
    needed = F.ceil(F.greatest(F.col("bytes") / max_bytes, F.col("members") / max_members)).cast("int")
    fits = (F.sum("bytes") <= max_bytes) & (F.sum("members") <= max_members)
    cut = F.map_from_entries(F.collect_list(F.struct("band", needed.alias("blocks"))))
    blocks = by_band.groupBy(F.col(group).alias("_group")).agg(F.when(~fits, cut).alias("blocks"))
    joined = members.join(stored(blocks, "tile-blocks"), F.col(group) == F.col("_group"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")[F.col("band")]).cast("int")

    def meet(step: int, make: Callable[[Column], Column]) -> Column:
        count = F.try_element_at("blocks", F.col("band") + step)
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), make)).otherwise(F.array().cast(TILES))

    dealt = F.concat(
        meet(0, lambda o: _tile(F.col("band"), F.least(own, o), F.greatest(own, o), 0, F.when(own != o, own < o))),
        meet(-1, lambda o: _tile(F.col("band"), own, o, 1, F.lit(True))),
        meet(1, lambda o: _tile(F.col("band") + 1, o, own, 1, F.lit(False))),
    )
    whole = F.array(_tile(F.lit(0), F.lit(0), F.lit(0), 0, F.lit(None)))
    return joined.withColumn("tiles", F.when(F.col("blocks").isNull(), whole).otherwise(dealt)).drop("_group", "blocks", "band")


def tile_sides(table: pa.Table) -> np.ndarray | None:
    """``upper`` of the members of one tile; None where everyone meets everyone."""
    return None if table["upper"].null_count else np.array(table["upper"])
