"""Phrase mining over sorted occurrence relations.

The corpus is stored once as a relation of word occurrences in the order of
(piece, position), where a piece is a run of text without punctuation or line breaks.
An occurrence of a phrase is a place in this relation. The next length comes from a
merge of the relation with itself, a place on; counting groups the places by
phrase; and only places of frequent phrases take part in the next merge, as a long
phrase is never more frequent than its parts.

The relation lies in blocks of about a million words of one language. A block counts
its phrases before the shuffle and learns in return which of them are frequent, as
one bit each. The first block that holds a frequent phrase spells it out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.words import mix, word_hashes

MIN_COUNT = 10
LONGEST = 3
# Share of a phrase's occurrences, in percent, that lie in one longer phrase when that one stands for both.
MOSTLY_INSIDE = 50
TOP = 2000

BLOCK_WORDS = 1_000_000
# Text whose phrases one counting task takes.
BUCKET_TEXT_BYTES = 16 << 20

# Lower-cases A-Z and makes every sign that ends a piece a full stop, which words never hold.
_SIGNS = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()
_JOIN = np.uint64(0x9E3779B97F4A7C15)


def occurrences(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The sorted relation of word occurrences: (lang, n_words, vocabulary, places).

    ``places`` numbers the words of ``vocabulary`` from 1, in text order; a 0 parts two pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[defaultdict, list[int]]] = {}

        def release(lang: str) -> pa.RecordBatch:
            codes, places = held.pop(lang)
            found = np.array(places, np.int32)
            words = [w.decode() for w in codes][1:]
            columns = [pa.array([lang]), pa.array([int((found > 0).sum())]), pa.array([words], pa.list_(pa.string())), pa.array([found.tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "vocabulary", "places"])

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = (text or b"").translate(_SIGNS).replace(b".", b" . ").split()
                if lang not in held:
                    codes = defaultdict(count().__next__)
                    codes[b"."]
                    held[lang] = codes, [0]
                codes, places = held[lang]
                places.extend(map(codes.__getitem__, words))
                places.append(0)
                size += len(words) + 1
                if size >= block_words:
                    # All languages at once, so that a task never holds more than one block's worth.
                    for known in list(held):
                        yield release(known)
                    size = 0
        for known in list(held):
            yield release(known)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(pack, "lang string, n_words bigint, vocabulary array<string>, places binary")


class Block:
    """A block's occurrences, and its phrases of growing length."""

    def __init__(self, lang: str, vocabulary: list[str], places: bytes):
        self.vocabulary = vocabulary
        self.codes = np.frombuffer(places, np.int32)
        hashes = word_hashes(" ".join([lang.encode().hex() or "-", *vocabulary]).encode())[0]
        self.words = np.append(np.uint64(0), mix(hashes[1:] ^ mix(hashes[:1])))
        self.size = 1
        self.starts = np.flatnonzero(self.codes)
        self.keys = self.words[self.codes[self.starts]]

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases' keys in ascending order, a place of each, and how often they occur."""
        keys, first, counts = np.unique(self.keys, return_index=True, return_counts=True)
        return keys, self.starts[first], counts

    def extend(self, frequent: np.ndarray) -> None:
        """Merge the places of ``frequent`` phrases (sorted keys) with those a word on: both parts of a longer phrase are frequent."""
        at = np.searchsorted(frequent, self.keys)
        kept = np.append(frequent, np.uint64(0))[at] == self.keys if len(frequent) else np.zeros(len(self.keys), bool)
        starts = self.starts[kept]
        follows = np.flatnonzero(np.diff(starts) == 1)
        self.size += 1
        self.starts = starts[follows]
        self.keys = mix(self.keys[kept][follows] * _JOIN + self.words[self.codes[self.starts + self.size - 1]])

    def phrase(self, start: int) -> str:
        return " ".join(self.vocabulary[c - 1] for c in self.codes[start : start + self.size])


COUNTS = "bucket int, block bigint, keys binary, counts binary"
KNOWN = "block bigint, size int, bucket int, frequent binary, spelled binary, totals binary"


def _open(table: pa.Table, known: pa.Table) -> tuple[int, Block, dict[int, list[dict]]]:
    """The block of ``table``, and what is known of its phrases by their length."""
    row = table.to_pylist()[0]
    found = defaultdict(list)
    for k in known.sort_by("bucket").to_pylist():
        found[k["size"]].append(k)
    return row["block"], Block(row["lang"], row["vocabulary"], row["places"]), found


def _frequent(keys: np.ndarray, known: list[dict], buckets: int) -> np.ndarray:
    """The frequent ones among a block's phrases, from the bits that each bucket returned."""
    dealt = keys % np.uint64(buckets)
    bits = [keys[dealt == k["bucket"]] for k in known]
    return np.sort(np.concatenate([b[np.unpackbits(np.frombuffer(k["frequent"], np.uint8), count=len(b)) > 0] for b, k in zip(bits, known)] or [keys[:0]]))


def frequent_groups(blocks: DataFrame, known: DataFrame | None, size: int, buckets: int, min_count: int) -> DataFrame:
    """Which phrases of ``size`` words are frequent, told to each block that holds them.

    ``known`` holds the answers for shorter phrases.
    """

    def grow(table: pa.Table, known: pa.Table) -> pa.Table:
        number, block, found = _open(table, known)
        while block.size < size:
            block.extend(_frequent(block.groups()[0], found[block.size], buckets))
        return counted(number, block)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch may hold hundreds of blocks; only one at a time is unpacked.
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                yield from counted(row["block"], Block(row["lang"], row["vocabulary"], row["places"])).to_batches()

    def counted(number: int, block: Block) -> pa.Table:
        keys, _, counts = block.groups()
        dealt = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(dealt, kind="stable")
        present, begin = np.unique(dealt[order], return_index=True)
        parts = np.split(order, begin[1:]) if len(order) else []
        return pa.table(
            {
                "bucket": present,
                "block": np.full(len(present), number, np.int64),
                "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([counts[p].astype(np.int32).tobytes() for p in parts], pa.binary()),
            }
        )

    def total(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        joined, counts = np.concatenate(keys), np.concatenate([np.frombuffer(c, np.int32) for c in table["counts"].to_pylist()])
        order = np.argsort(joined, kind="stable")
        begin = np.flatnonzero(np.append(True, joined[order][1:] != joined[order][:-1]))
        sums = np.add.reduceat(counts[order].astype(np.int64), begin)
        sizes = np.diff(np.append(begin, len(order)))
        totals, first = np.zeros(len(joined), np.int64), np.zeros(len(joined), bool)
        totals[order], first[order[begin]] = np.repeat(sums, sizes), True
        frequent = totals >= min_count
        spelled = [np.flatnonzero(s) for s in np.split(frequent & first, ends)]
        return pa.table(
            {
                "block": table["block"],
                "size": np.full(len(keys), size, np.int32),
                "bucket": table["bucket"],
                "frequent": pa.array([np.packbits(f).tobytes() for f in np.split(frequent, ends)], pa.binary()),
                "spelled": pa.array([s.astype(np.int32).tobytes() for s in spelled], pa.binary()),
                "totals": pa.array([t[s].tobytes() for t, s in zip(np.split(totals, ends), spelled)], pa.binary()),
            }
        )

    if known is None:
        counts = blocks.select("block", "lang", "vocabulary", "places").mapInArrow(first, COUNTS)
    else:
        counts = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(grow, COUNTS)
    return stored(counts.groupBy("bucket").applyInArrow(total, KNOWN), "frequent-phrases")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases as (lang, size, phrase, n), and (lang, n) with all words of each language."""
    blocks = stored(occurrences(docs, block_words).withColumn("block", F.monotonically_increasing_id()), "occurrences")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-text_bytes // BUCKET_TEXT_BYTES) or 1
    known = None
    for size in range(1, longest + 1):
        found = frequent_groups(blocks, known, size, buckets, min_count)
        known = found if known is None else known.union(found)

    def spell(table: pa.Table, known: pa.Table) -> pa.Table:
        phrases, sizes, totals = [], [], []
        _, block, found = _open(table, known)
        while True:
            keys, places, _ = block.groups()
            dealt = keys % np.uint64(buckets)
            for k in found[block.size]:
                here = places[dealt == k["bucket"]][np.frombuffer(k["spelled"], np.int32)]
                phrases += [block.phrase(start) for start in here.tolist()]
                totals.append(np.frombuffer(k["totals"], np.int64))
                sizes += [block.size] * len(here)
            if block.size == longest:
                break
            block.extend(_frequent(keys, found[block.size], buckets))
        langs = pa.array(table["lang"].to_pylist() * len(phrases), pa.string())
        return pa.table({"lang": langs, "size": pa.array(sizes, pa.int32()), "phrase": pa.array(phrases, pa.string()), "n": np.concatenate([*totals, np.zeros(0, np.int64)])})

    pairs = blocks.groupBy("block").cogroup(known.groupBy("block"))
    phrases = stored(pairs.applyInArrow(spell, "lang string, size int, phrase string, n bigint"), "phrases")
    return phrases, blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each language's best phrases of two to ``longest`` words: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times by themselves. Its score is ``floor(1000000 * a * a / (l * r))`` at the
    cut where that is lowest, the earliest of them. A phrase is left out when a
    frequent longer phrase around it takes at least half of its occurrences.
    ``n`` counts all words of the language. Rows without language count as ``und``;
    a null text has no words; repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, longest, min_count, block_words)
    words = F.split("phrase", " ")
    long = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = long.select("lang", "phrase", "size", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        *["lang", "phrase", "size", "a", "cut"],
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    part = phrases.select("lang", "phrase", "n")
    both = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    # A score is at most a million. Counts below 10^15 keep the product within 38 digits.
    exact = {c: f"cast({c} as decimal(15, 0))" for c in ("a", "l", "r")}
    score = F.expr("(cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({l} * {r})".format(**exact))
    scored = both.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = [(size, at) for size in range(2, longest) for at in range(longest - size + 1)]
    inside = F.array(*[F.when(F.col("size") >= at + size, F.array_join(F.slice(words, at + 1, size), " ")) for size, at in inner])
    around = long.select("lang", "size", "a", F.explode(inside).alias("phrase")).where("phrase is not null")
    around = around.where(F.size(words) < F.col("size")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < MOSTLY_INSIDE * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", F.col("best.score").alias("score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand best collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
