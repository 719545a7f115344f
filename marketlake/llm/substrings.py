"""Removal of repeated byte strings by sorted suffixes.

A string of 50 bytes that several documents hold is found in two steps. Every
run of 50 bytes contains an anchor, the 16 bytes in it with the smallest hash,
and equal strings have equal anchors. Anchors that two documents share are
looked up first; most of a corpus has none and goes no further. The bytes around
the shared ones are dealt to shards by anchor, equal surroundings once. A shard
sorts its suffixes by external induced sorting (see ``suffixes``); neighbours
that agree on 50 bytes are one string, which stays in the document with the
smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.recurrence import BLOCKS, bucket_count, gather_marks, pack_marks, read_column, read_marks, shared_keys, with_marks
from marketlake.llm.suffixes import suffix_order
from marketlake.llm.words import mix

LENGTH, ANCHOR = 50, 16
SHARD_TEXT_BYTES = 8 << 20
FLUSH_BYTES = 32 << 20


def _eights(raw: np.ndarray, count: int) -> np.ndarray:
    """The eight bytes from each of ``count`` places on, as one number."""
    padded = np.concatenate((raw, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (count,), (1,))


def _string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on where so many are left."""
    count = len(raw) - length + 1
    eights = _eights(raw, len(raw))
    hashes = np.zeros(count, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + eights[at : at + count])
    return hashes


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: the smallest hash of ``ANCHOR`` bytes in each run of ``LENGTH`` bytes, ties included."""
    if len(raw) < LENGTH:
        return np.array([], np.int64), np.array([], np.uint64)
    hashes, width = _string_hashes(raw, ANCHOR), LENGTH - ANCHOR + 1
    smallest = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate((edge, smallest, edge)), width, np.maximum) == hashes)
    return places, hashes[places]


def anchored_strings(places: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the ``LENGTH``-byte strings that each anchor of a text of ``size`` bytes stands for.

    A string belongs to its leftmost smallest anchor, so strings that reach a smaller
    neighbour are left to that one. Every string has an anchor that keeps it.
    """
    first, last = np.maximum(places - (LENGTH - ANCHOR), 0), np.minimum(places, size - LENGTH)
    after = np.flatnonzero(hashes[:-1] <= hashes[1:]) + 1
    first[after] = np.maximum(first[after], places[after - 1] + 1)
    before = np.flatnonzero(hashes[1:] < hashes[:-1])
    last[before] = np.minimum(last[before], places[before + 1] - (LENGTH - ANCHOR) - 1)
    return first, last


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)


def repeated_starts(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place of the joined ``texts``: the smallest of ``ids`` whose text holds the ``LENGTH`` bytes there.

    Also returns where each text begins. Places with fewer bytes left in their
    text get the largest number.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(raw)) + LENGTH <= (begins + sizes)[owner]
    order = suffix_order(raw, LENGTH)
    order = order[whole[order]]
    strings = np.append(_string_hashes(raw, LENGTH), np.zeros(LENGTH - 1, np.uint64))[order]
    first = np.flatnonzero(np.concatenate(([True], strings[1:] != strings[:-1])))
    smallest = np.minimum.reduceat(ids[owner[order]], first)
    found = np.full(len(raw), np.iinfo(np.int64).max)
    found[order] = np.repeat(smallest, np.diff(np.append(first, len(order))))
    return found, begins


def _sort_shard(table: pa.Table, shards: int) -> pa.Table:
    """Runs of places at which strings begin that a smaller id holds, packed by document."""
    ids, row_keys, counts = read_column(table, "ids", np.int64), read_column(table, "row_keys", np.int64), read_column(table, "counts", np.int32)
    places, sizes = read_column(table, "places", np.int32), read_column(table, "sizes", np.int32)
    text, ends = b"".join(x.as_py() for x in table["around"]), np.cumsum(sizes, dtype=np.int64)
    row = np.repeat(np.arange(len(ids)), counts)
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(text[e - s : e], len(numbers)) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)])
    smallest = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, ids[row])
    found, begins = repeated_starts(list(numbers), smallest)
    found = np.append(found, np.full(LENGTH, np.iinfo(np.int64).max))
    # One column for each place a string may begin at, and a closed one at either end.
    width = 2 * (LENGTH - ANCHOR) + ANCHOR - LENGTH + 1
    gone = np.zeros((len(which), width + 2), np.int8)
    for at in range(width):
        gone[:, at + 1] = (at + LENGTH <= sizes) & (found[begins[which] + at] < ids[row])
    change = np.diff(gone, axis=1)
    at, start = np.nonzero(change == 1)
    _, stop = np.nonzero(change == -1)
    runs = np.stack((places[at] + start, places[at] + stop), axis=1).astype(np.int32)
    return pack_marks(ids, row_keys, row[at], runs.view(np.uint64).ravel(), shards)


def surroundings(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchors in ``marks`` of every text, packed by the shard that sorts them."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row, key, text, marks in zip(*(batch.column(c) for c in ("_id", "_key", "text", "marks")), strict=True):
            raw = _bytes(text)
            places, hashes = anchors(raw)
            begin, last = anchored_strings(places, hashes, len(raw))
            known = np.isin(hashes, read_marks(marks)) & (begin <= last)
            if known.any():
                sizes = last[known] + LENGTH - begin[known]
                dealt = (mix(hashes[known]) >> np.uint64(20)) % np.uint64(shards)
                held.append((row.as_py(), key.as_py(), raw, begin[known], sizes, dealt.astype(np.int32)))
                size += len(raw) + int(sizes.sum())
            if size >= FLUSH_BYTES:
                yield from _pack_surroundings(held)
                held, size = [], 0
    if held:
        yield from _pack_surroundings(held)


def _pack_surroundings(held: list[tuple]) -> Iterator[pa.RecordBatch]:
    ids, row_keys = np.array([h[0] for h in held]), np.array([h[1] for h in held])
    raw, begin, sizes, dealt = (np.concatenate([h[k] for h in held]) for k in range(2, 6))
    owner = np.repeat(np.arange(len(held)), [len(h[3]) for h in held])
    lengths = np.array([len(h[2]) for h in held])
    offsets = np.cumsum(lengths) - lengths
    order = np.argsort(dealt, kind="stable")
    found, first = np.unique(dealt[order], return_index=True)
    for shard, here in zip(found, np.split(order, first[1:]), strict=True):
        rows, counts = np.unique(owner[here], return_counts=True)
        size = sizes[here]
        ends = np.cumsum(size)
        at = np.repeat(begin[here] + offsets[owner[here]] - ends + size, size) + np.arange(ends[-1])
        columns = [ids[rows], row_keys[rows], counts.astype(np.int32), begin[here].astype(np.int32), size.astype(np.int32), raw[at]]
        names = ["shard", "ids", "row_keys", "counts", "places", "sizes", "around"]
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]], names)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``marks``: runs of places where 50 bytes begin that a document with a smaller id also holds."""
    shards = bucket_count(docs, SHARD_TEXT_BYTES)

    def anchor_keys(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        _, hashes = anchors(np.frombuffer(raw, np.uint8))
        return hashes, mix(hashes)

    candidates = with_marks(docs, shared_keys(docs, anchor_keys, bucket_count(docs), later_only=False), "shared-anchors")

    around = candidates.filter("marks is not null").select("_id", "_key", "text", "marks")
    dealt = around.mapInArrow(lambda batches: surroundings(batches, shards), "shard int, ids binary, row_keys binary, counts binary, places binary, sizes binary, around binary")
    runs = dealt.groupBy("shard").applyInArrow(lambda table: _sort_shard(table, shards), BLOCKS)
    return with_marks(docs, gather_marks(runs), "repeated-strings")


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row, without byte strings that a smaller doc_id holds.

    A byte goes when 50 bytes around it also lie in a document with a smaller id,
    as the texts came. ``kept`` is binary, since a cut may split a character. A
    null text is empty. Rows without doc_id come last in id order; rows with one
    id never take from each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, marks in zip(batch.column("text"), batch.column("marks"), strict=True):
                raw, runs = _bytes(text), read_marks(marks).view(np.int32).reshape(-1, 2)
                change = np.zeros(len(raw) + 1, np.int64)
                np.add.at(change, runs[:, 0], 1)
                np.add.at(change, runs[:, 1] - 1 + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int((np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1).sum())
                results.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([r[k] for r in results], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = repeated_strings(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "marks")
    return marked.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without 50-byte strings of earlier ones: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
