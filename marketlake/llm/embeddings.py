"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Vectors of one label are projected to a number of random directions. On each
sorted projection, every vector opens a window around itself, and each vector
inside it counts one collision for the pair. A similar pair collides on most
projections, others on few. Pairs with enough collisions are verified by their
cosine in double precision. The count asked for follows from the wanted recall:
at the threshold, the difference of two projections is normal with a known
width, so collisions are binomial.

Equal vectors collapse into one first. The rest is compared in tiles of bounded
size; the first projection sets vectors apart that cannot be similar. A tile
returns a count and one link for each vector, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import LAST_ID, order_id, stored
from marketlake.llm.tiles import TILE_KEYS, deal_tiles, tile_sides

PROJECTIONS = 32
WINDOW = 1.5
RECALL = 0.999
TILE_VECTORS = 1500


def directions(dimensions: int, count: int = PROJECTIONS) -> np.ndarray:
    """Random unit directions as columns, the same everywhere."""
    found = np.random.default_rng(5).standard_normal((dimensions, count))
    return found / np.linalg.norm(found, axis=0)


def needed_collisions(count: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest number of collisions that a pair at the threshold reaches with probability ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    reached = 0.0
    for k in range(count, 0, -1):
        reached += math.comb(count, k) * hit**k * (1 - hit) ** (count - k)
        if reached >= recall:
            return k
    return 0


def count_collisions(a: np.ndarray, b: np.ndarray, width: float) -> np.ndarray:
    """For every pair of rows of two projection tables, on how many projections they lie within ``width``."""
    counts = np.zeros((len(a), len(b)), np.int8)
    for k in range(a.shape[1]):
        order = np.argsort(b[:, k])
        line = b[order, k]
        low, high = np.searchsorted(line, a[:, k] - width), np.searchsorted(line, a[:, k] + width, "right")
        for query in range(len(a)):
            counts[query, order[low[query] : high[query]]] += 1
    return counts


def similar_pairs(vectors: np.ndarray, threshold: float, upper: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``threshold``; with ``upper``, only those of an upper and another row."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, others = (np.arange(len(unit)),) * 2 if upper is None else (np.flatnonzero(upper), np.flatnonzero(~upper))
    projected = unit @ directions(unit.shape[1])
    width = WINDOW * math.sqrt((2 - 2 * threshold) / unit.shape[1])
    a, b = np.nonzero(count_collisions(projected[rows], projected[others], width) >= needed_collisions())
    a, b = rows[a], others[b]
    if upper is None:
        a, b = a[a < b], b[a < b]
    alike = np.concatenate([np.einsum("ij,ij->i", unit[a[k : k + 100_000]], unit[b[k : k + 100_000]]) for k in range(0, len(a), 100_000)] or [np.zeros(0)])
    return a[alike >= threshold], b[alike >= threshold]


def _link_tile(threshold: float):
    def link(table: pa.Table) -> pa.Table:
        upper = tile_sides(table)
        nodes, weights = np.array(table["node"]), np.array(table["copies"])
        found = np.zeros(len(nodes), np.int64)
        nearest = np.arange(len(nodes))
        if len(nodes) > 1 and (upper is None or (upper.any() and not upper.all())):
            vectors = np.array(table["embedding"].to_pylist(), np.float64)
            a, b = similar_pairs(vectors, threshold, upper)
            found = np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
            # Linking every vector to the first of its group keeps all groups whole.
            changed = True
            while changed:
                before = nearest.copy()
                np.minimum.at(nearest, a, nearest[b])
                np.minimum.at(nearest, b, nearest[a])
                changed = (before != nearest).any()
        return pa.table({"node": nodes, "found": found.astype(np.int64), "other": nodes[nearest]})

    return link


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine reaches
    ``threshold``. A null label or vector, a zero vector and one with null or
    non-finite numbers link with nothing. Vectors of different length never link.
    ``component_id`` is the smallest vec_id that links reach; rows without a
    vec_id take part and come last. Equal rows link with each other.
    """
    embedding = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("label").isNotNull() & (F.size("embedding") > 0) & sound & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", order_id("vec_id").alias("_id"), "label", embedding.alias("embedding"))
    rows = rows.withColumn("node", F.when(F.coalesce(valid, F.lit(False)), F.xxhash64("label", "embedding")))
    distinct = rows.filter("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.first(F.xxhash64("label", F.size("embedding"))).alias("kind"), F.count("*").alias("copies")
    )

    # Two similar unit vectors differ by less than ``reach`` on any direction, so by one band at most.
    reach = math.sqrt(2 - 2 * threshold)
    first_axis = F.aggregate(F.transform("embedding", lambda x, i: F.when(i % 2 == 0, x).otherwise(-x)), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x) * F.size("embedding"))
    distinct = stored(distinct.withColumn("band", F.floor(first_axis / norm / reach).cast("int")), "distinct-vectors")
    dealt = deal_tiles(distinct, "kind", "node", F.size("embedding") * 8, 1 << 30, TILE_VECTORS)
    dealt = dealt.select("node", "copies", "kind", "embedding", F.inline("tiles"))
    found = stored(dealt.groupBy("kind", *TILE_KEYS).applyInArrow(_link_tile(threshold), "node bigint, found bigint, other bigint"), "vector-links")

    groups = connected_components(found, "node", "other").toDF("_member", "component")
    counts = found.groupBy("node").agg(F.sum("found").alias("found")).join(distinct.select("node", "copies"), "node")
    nodes = counts.join(groups, F.col("node") == F.col("_member"), "left")
    nodes = stored(nodes.select(F.col("node").alias("_node"), (F.col("found") + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")), "vector-groups")
    joined = stored(rows.select("vec_id", "_id", "node").join(nodes, F.col("node") == F.col("_node"), "left").drop("_node", "node"), "grouped-vectors")
    first = joined.filter("component is not null").groupBy(F.col("component").alias("_component")).agg(F.min("_id").alias("first"))
    result = joined.join(stored(first, "first-vectors"), F.col("component") == F.col("_component"), "left")
    smallest = F.coalesce("first", "_id")
    return result.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.nullif(smallest, F.lit(LAST_ID)).alias("component_id"), (F.col("_id") == smallest).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93: vec_id, n_links, component_id, kept."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)
