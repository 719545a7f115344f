"""Removal of benchmark passages from training documents.

Benchmark texts are normalised to lower-case words and cut into windows of 13
words (a shorter text is one window). Their hashes are broadcast in blocks of a
fixed size, however large the benchmark is, and every training document slides
the same windows over its whole text. A hash hit is verified word by word, so
the result is exact.

The words of a document that lie in a benchmark window are *hit*. A document is
contaminated when at least a twentieth of its words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.storage import put_back, set_aside, stored

WINDOW = 13
# Benchmark texts are broadcast in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20

# ASCII letters in lower case and digits stay; other ASCII bytes separate words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

HITS = "_spans array<struct<start:int,stop:int>>, _items array<string>, _n_words bigint"


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words: digits, letters and everything beyond ASCII."""
    return [] if not text else text.encode("utf-8", "replace").translate(_NORMAL).split()


class WindowIndex:
    """Windows of a block of benchmark texts, searchable by hash and checked word by word."""

    def __init__(self, texts: list[tuple[object, str | None]], width: int = WINDOW):
        self.words: dict[bytes, int] = {}
        self.items = [str(item) for item, _ in texts]
        self.factors = np.random.default_rng(7).integers(1, 2**63, width, dtype=np.uint64) | np.uint64(1)
        by_size: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k, (_, text) in enumerate(texts):
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in normal_words(text)], np.uint32)
            if len(ids):
                windows = np.lib.stride_tricks.sliding_window_view(ids, min(width, len(ids)))
                by_size.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), k, np.int32)))
        self.tables = {}
        for size, parts in by_size.items():
            windows, owners = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            hashes = (windows * self.factors[:size]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], windows[order], owners[order]

    def search(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(start, stop, items) of every window of ``ids`` that a benchmark text holds."""
        breaks = np.flatnonzero(np.concatenate(([True], ids == 0, [True])))
        runs = np.diff(breaks) - 1
        for size, (hashes, windows, owners) in self.tables.items():
            long = np.flatnonzero(runs >= size)
            if not len(long):
                continue
            counts = runs[long] - size + 1
            before = np.cumsum(counts) - counts
            at = np.repeat(breaks[long] - before, counts) + np.arange(counts.sum())
            sums = np.zeros(len(at), np.uint64)
            for j in range(size):
                sums += ids[at + j] * self.factors[j]
            low, high = np.searchsorted(hashes, sums), np.searchsorted(hashes, sums, "right")
            for hit in np.flatnonzero(high > low):
                start, rows = int(at[hit]), slice(low[hit], high[hit])
                same = (windows[rows] == ids[start : start + size]).all(axis=1)
                if same.any():
                    yield start, start + size, {self.items[k] for k in owners[rows][same]}


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [(a, b) for a, b in merged]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark texts in blocks of about ``block_bytes``, one block on the driver at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def _search_block(docs: DataFrame, block: list, width: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(WindowIndex(block, width))
    kept = [f for f in docs.schema.fields if f.name not in ("_spans", "_items", "_n_words")]
    earlier = len(kept) < len(docs.schema.fields)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        number = index.words.get
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                spans, items, counts = [], [], []
                for i, text in enumerate(rows.column("text")):
                    words = normal_words(text.as_py())
                    ids = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
                    found = list(index.search(ids))
                    places, names = [f[:2] for f in found], set().union(*[f[2] for f in found])
                    if earlier:
                        places += [(s["start"], s["stop"]) for s in rows.column("_spans")[i].as_py()]
                        names |= set(rows.column("_items")[i].as_py())
                    spans.append([{"start": a, "stop": b} for a, b in _merge(places)])
                    items.append(sorted(names))
                    counts.append(len(words))
                new = [pa.array(spans, span_type), pa.array(items, pa.list_(pa.string())), pa.array(counts, pa.int64())]
                old = [rows.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(old + new, [f.name for f in kept] + ["_spans", "_items", "_n_words"])

    return docs.mapInArrow(hits, StructType([*kept, *StructType.fromDDL(HITS).fields]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to every row of ``docs`` the benchmark passages in its ``text``.

    New columns: ``_spans``, the merged word ranges covered by benchmark windows;
    ``_items``, the sorted ids of the texts they come from; ``_n_words``. A null
    or wordless text has none; a null or wordless benchmark text matches nothing.
    ``docs`` may not have columns of these names (see ``storage.set_aside``).
    Only the columns named are used, so others may be of any kind. Each further
    block of the benchmark adds its hits to those stored before it.
    """
    found = docs
    for block in _blocks(benchmark, block_bytes):
        if found is not docs:
            found = stored(found, "benchmark-hits")
        found = _search_block(found, block, width)
    return found


def hit_words() -> Column:
    return F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("_n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others are unchanged."""
    found = benchmark_hits(set_aside(docs, "text"), benchmark).filter(is_contaminated() == F.lit(False))
    return found.select(*put_back(found, docs.columns, "text"))


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``, the rest of the text unchanged."""
    rows = set_aside(docs, "text")
    names = rows.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                if spans:
                    raw = text.encode("utf-8", "replace")
                    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
                    at, kept = 0, []
                    for s in spans:
                        kept.append(raw[at : words[s["start"]][0]])
                        at = words[s["stop"] - 1][1]
                    text = b"".join([*kept, raw[at:]]).decode("utf-8", "replace")
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    found = benchmark_hits(rows, benchmark).mapInArrow(cut, rows.schema)
    return found.select(*put_back(found, docs.columns, "text"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined
    sorted item ids), contaminated.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
