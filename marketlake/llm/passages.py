"""Removal of repeated passages by prefix-partitioned suffix trees over words.

Every word begins a suffix of its document. Suffixes are dealt to groups by a
prefix of variable length: up to and with the first word that is not among the
corpus's frequent ones. So no group holds all suffixes that begin with "the",
and each fits a task. In a group, suffixes with a common path of 13 words meet
in one internal node of the group's tree; only nodes that deep matter, so a
suffix carries its path as one hash. A node with leaves in several documents is
a repeat, and stays in the document with the smallest id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.recurrence import bucket_count, covered, read_marks, shared_keys, with_marks
from marketlake.llm.words import mix, shingle_hashes, word_hashes

DEPTH = 13
# A word is frequent when it makes up more than this share of all words, so there are at most a thousand.
FREQUENT = 0.001


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the frequent words. They only decide how the work is dealt, never the result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(w for text in batch.column(0) for w in (text.as_py() or "").split(" "))
            total = sum(words.values())
            # A word below a quarter of the share in this batch adds little to a frequent one.
            often = [(w, n) for w, n in words.items() if n > total * FREQUENT / 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *[w for w, _ in often]], pa.string()), pa.array([total, *[n for _, n in often]], pa.int64())], ["word", "n"]
            )

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(round(1 / FREQUENT) + 1).collect()
    total = sum(r["n"] for r in rows if r["word"] is None)
    words = [r["word"].encode("utf-8", "replace") for r in rows if r["word"] and r["n"] > total * FREQUENT]
    return np.sort(np.concatenate([word_hashes(w)[0] for w in words] or [np.array([], np.uint64)]))


def suffix_groups(words: np.ndarray, frequent: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of at least ``depth`` words, the hash of its prefix up to the first word that is not frequent."""
    padded = np.append(frequent, np.uint64(0))
    common = padded[np.searchsorted(frequent, words)] == words
    prefix = mix(words[: len(words) - depth + 1])
    open_ = np.flatnonzero(common[: len(prefix)])
    for i in range(1, depth):
        if not len(open_):
            break
        prefix[open_] = mix(prefix[open_] + words[open_ + i])
        open_ = open_[common[open_ + i]]
    return prefix


def repeated_passages(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``docs`` with ``marks``: the hashed windows of ``depth`` words that a document with a smaller id also holds."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))

    def keys(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        words, _, _ = word_hashes(raw)
        if len(words) < depth:
            return words[:0], words[:0]
        return shingle_hashes(words, depth), suffix_groups(words, frequent.value, depth)

    return with_marks(docs, shared_keys(docs, keys, bucket_count(docs), later_only=True), "repeated-passages")


def remove_repeated_passages(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row, without passages that a document with a smaller id holds.

    A word goes when a window of ``depth`` words around it also lies in a document
    with a smaller id, as the texts came. The words that stay are joined by single
    spaces. A null text has no words. Rows without doc_id come last in id order;
    rows with one id never take from each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, marks in zip(batch.column("text"), batch.column("marks"), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                words, gone = raw.split(), read_marks(marks)
                counts.append(len(words))
                removed.append(0)
                if len(gone):
                    hashes, _, _ = word_hashes(raw)
                    out = covered(np.flatnonzero(np.isin(shingle_hashes(hashes, depth), gone)), depth, len(words))
                    words = [w for w, o in zip(words, out.tolist(), strict=True) if not o]
                    removed[-1] = int(out.sum())
                texts.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    marked = repeated_passages(docs, depth).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "marks")
    return marked.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages repeated from earlier ones: doc_id, n_words, n_removed, kept_sha256."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
