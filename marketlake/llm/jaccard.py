"""Similarity join on word shingles, and the groups of near-duplicates it links.

A document is the set of its distinct word shingles. Two documents link when
the Jaccard similarity of their sets reaches a threshold, as counted by an exact
intersection. Few pairs are compared:

1. Equal sets collapse into one, so exact copies cost nothing further.
2. The hash space is cut into more parts than two linked sets can differ in, so
   that sets of a linked pair agree on a given part with a chance of a third or
   more. Sets that agree on one of the parts compared are candidates. Only parts
   that hold several shingles count: texts that merely share a common phrase agree
   on a part with one, and would chain most of a large corpus into one group. So
   many parts are compared that a linked pair is missed once in 10 million at the
   threshold and less above it, whatever the size of the texts. The number of parts
   depends on the size, in levels; a set near the top of its level also appears in
   the next.
3. Connected candidates are compared in tiles. In a tile, hashed bitmaps bound
   the overlap of every pair from above by counting bits; pairs that may reach
   the threshold, and are not connected yet, get an exact intersection of their
   sorted arrays. A tile returns at most one link for each member, never all
   pairs. Groups too large for a tile are dealt over tiles by size band, as only
   sets of the same or the next band can link, and by blocks within a band.
4. Connected components over the links give the groups.

No task holds a whole group, however many copies it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import LAST_ID, order_id, put_back, set_aside, stored, text_key
from marketlake.llm.tiles import TILE_KEYS, TILES, deal_tiles, tile_sides
from marketlake.llm.words import WORD, mix, shingle_hashes, word_hashes

LEVEL = 1.5
TELLING_PARTS = 32
PART_SHINGLES = 3
TILE_BYTES = 32 << 20
TILE_SETS = 4000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case; empty without words."""
    hashes, _, _ = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(shingle_hashes(hashes, words))


def _parts_compared(threshold: float) -> tuple[int, int]:
    """How many parts are compared, and how many shingles a part must hold to count.

    About ``TELLING_PARTS`` of the parts hold so many shingles that two sets as
    similar as ``threshold`` have in common.
    """
    common = threshold / max(1 - threshold, 0.001) / LEVEL
    least = min(PART_SHINGLES, math.ceil(common))
    fewer = sum(math.exp(-common) * common**k / math.factorial(k) for k in range(least))
    return math.ceil(TELLING_PARTS / (1 - fewer)), least


def part_keys(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of which two sets as similar as ``threshold`` share at least one."""
    size = len(shingles)
    if not size:
        return shingles
    compared, least = _parts_compared(threshold)
    level = math.floor(math.log(size) / math.log(LEVEL) + 1e-9)
    keys = []
    for k in (level, level + 1):
        if k > level and size / threshold < LEVEL**k - 1e-6:
            break
        most_different = (1 - threshold) / (1 + threshold) * 2 * LEVEL ** (k + 1)
        parts = math.floor(most_different + 1e-6) + 1
        # Small sets have few parts, so they are cut anew until there are enough; one part is the whole set.
        cuts = 1 if parts == 1 else -(-compared // parts)
        seeds = mix(np.arange(cuts, dtype=np.uint64) + np.uint64(k << 8))
        place = (mix(shingles[None, :] ^ seeds[:, None]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        place += np.arange(cuts, dtype=np.uint64)[:, None] * np.uint64(parts)
        cut, member = np.nonzero(place < compared)
        place = place[cut, member]
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.array([], np.int64)
        if len(first):
            sums = np.add.reduceat(mix(shingles)[member[order]], first)
            # Two parts hold too little of a small set to ask for as much; one part is the whole set.
            telling = np.diff(np.append(first, len(place))) >= min(parts, least)
            keys.append(mix(mix(sums) + place[first] + np.uint64(k << 32))[telling])
    return np.concatenate(keys) if keys else shingles[:0]


def _digest(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """(_id, _key, set_id, size, parts) of every row; set_id is null without words."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                total = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
                ids.append(int(total.view(np.int64)[0]) if len(shingles) else None)
                keys.append(part_keys(shingles, threshold).view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            parts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else np.array([], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_key"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), parts],
                ["_id", "_key", "set_id", "size", "parts"],
            )

    rows = docs.select(order_id().alias("_id"), text_key().alias("_key"), "text")
    return rows.mapInArrow(digest, "_id bigint, _key bigint, set_id bigint, size bigint, parts array<bigint>")


def _candidate_groups(digests: DataFrame) -> DataFrame:
    """(node, component) of the sets that are connected through shared parts."""
    parts = digests.filter("set_id is not null").select(F.explode("parts").alias("part"), "set_id")
    shared = parts.groupBy("part").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub <> last")
    hubs = stored(shared.select(F.col("part").alias("_part"), "hub"), "shared-parts")
    return connected_components(parts.join(hubs, F.col("part") == F.col("_part")), "hub", "set_id")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], threshold: float, upper: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a tile; with ``upper``, only pairs of an upper and another set."""
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(10, min(15, math.ceil(math.log2(2 * sizes.max()))))
    maps = np.zeros((len(sets), bits), bool)
    for i, s in enumerate(sets):
        maps[i, (s & np.uint64(bits - 1)).astype(np.int64)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)) if upper is None else np.flatnonzero(upper):
        open_ = group != group[i] if upper is None else (group != group[i]) & ~upper
        others = np.flatnonzero(open_ & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i]) - 1e-9))
        differing = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        overlap = (sizes[others] + sizes[i] - differing) / 2
        possible = others[overlap * (1 + threshold) >= threshold * (sizes[others] + sizes[i]) - 1e-6]
        for j in possible:
            if group[i] == group[j]:
                continue
            small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            if 1000 * common >= round(1000 * threshold) * int(sizes[i] + sizes[j] - common):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _links(docs: DataFrame, digests: DataFrame, groups: DataFrame, words: int, threshold: float) -> DataFrame:
    """(a, b) links between set ids, enough to connect every pair as similar as ``threshold``."""
    sets = digests.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct("_id", "_key")).alias("row"), F.first("size").alias("size"))
    members = stored(sets.join(groups, F.col("set_id") == F.col("node")).select("set_id", "row.*", "size", "component"), "set-members")
    band = F.floor(F.log(F.col("size").cast("double")) / F.lit(math.log(1 / threshold)) + 1e-9).cast("int")
    members = members.withColumn("band", band)
    members = deal_tiles(members, "component", "set_id", F.col("size") * 8, TILE_BYTES, TILE_SETS)
    members = members.withColumnsRenamed({"_id": "_row_id", "_key": "_row_key"}).drop("size")

    texts = docs.select(order_id().alias("_id"), text_key().alias("_key"), "text")
    same_row = (F.col("_id") == F.col("_row_id")) & (F.col("_key") == F.col("_row_key"))
    texts = texts.join(members, same_row).drop("_id", "_key", "_row_id", "_row_key")

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["set_id", "component", "tiles"]
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(sets, pa.binary())], [*names, "shingles"])

    with_sets = texts.mapInArrow(add_sets, f"set_id bigint, component bigint, tiles {TILES}, shingles binary")
    dealt = with_sets.select("set_id", "component", "shingles", F.inline("tiles"))

    def link_tile(table: pa.Table) -> pa.Table:
        upper = tile_sides(table)
        if table.num_rows < 2 or (upper is not None and (upper.all() or not upper.any())):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        links = link_sets(np.array(table["set_id"]), sets, threshold, upper)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return dealt.groupBy("component", *TILE_KEYS).applyInArrow(link_tile, "a bigint, b bigint")


def similar_rows(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(_id, _key, size, component) of every row of ``docs``; rows that links connect share a component.

    ``size`` is the number of shingles. A null or wordless text has no component.
    ``_id`` and ``_key`` name the row (see ``storage``).
    """
    digests = stored(_digest(docs, words, threshold), "shingle-digests")
    links = _links(docs, digests, _candidate_groups(digests), words, threshold)
    groups = connected_components(links, "a", "b")
    rows = digests.select("_id", "_key", "size", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    return stored(rows.select("_id", "_key", "size", F.coalesce("component", "set_id").alias("component")), "set-components")


def similarity_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(_id, _key, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach. A null or wordless
    text has no shingles and stands alone, as do texts that nothing resembles.
    Rows without doc_id take part and come last in id order; a group of only
    such rows has a null component_id. ``_id`` and ``_key`` name the row (see
    ``storage``); identical rows give identical results.
    """
    rows = similar_rows(docs, words, threshold)
    first = rows.filter("component is not null").groupBy("component").agg(F.min("_id").alias("first"))
    first = stored(first.select(F.col("component").alias("_component"), "first"), "first-members")
    found = rows.join(first, F.col("component") == F.col("_component"), "left")
    component = F.nullif(F.coalesce("first", "_id"), F.lit(LAST_ID))
    return found.select("_id", "_key", F.col("size").alias("n_shingles"), component.alias("component_id"))


def keep_first(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, unchanged.

    Only the texts decide what is a duplicate: rows that share a doc_id, or have
    none, all stay if their texts differ. Every row without words stays.
    """
    grouped = similar_rows(docs, words, threshold).filter("component is not null")
    first = grouped.groupBy("component").agg(F.min(F.struct("_id", "_key")).alias("row"))
    kept = stored(first.select(F.col("row._id").alias("_first_id"), F.col("row._key").alias("_first_key")), "first-documents")
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    rows = set_aside(docs.filter(has_words), "doc_id", "text").withColumns({"_id": order_id(), "_key": text_key()})
    same = (F.col("_id") == F.col("_first_id")) & (F.col("_key") == F.col("_first_key"))
    firsts = rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_key"])
    return firsts.select(*put_back(firsts, docs.columns, "doc_id", "text")).union(docs.filter(~has_words))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles: doc_id, n_shingles, component_id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = similarity_groups(docs, words=3, threshold=0.9)
    return groups.select(F.nullif("_id", F.lit(LAST_ID)).alias("doc_id"), "n_shingles", "component_id")
