"""Finds keys that several documents hold, without one row for each key.

A map task packs the keys of its documents into one binary block for each
bucket. A bucket's blocks meet in one task, which sorts their keys as arrays and
returns, for each document, the keys that matter. Buckets are cut so that one
fits a task, at any input size. What it found goes back the same way: packed by
the bucket that gathers a document's marks, never as a row for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import order_id, stored, text_key
from marketlake.llm.words import mix

BUCKET_TEXT_BYTES = 32 << 20
FLUSH_KEYS = 3_000_000

BLOCKS = "bucket int, ids binary, row_keys binary, counts binary, found binary"

# From a text's bytes: its keys, and the number that deals each key to a bucket.
Keys = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def bucket_count(docs: DataFrame, text_bytes: int = BUCKET_TEXT_BYTES) -> int:
    """One bucket for each ``text_bytes`` of text, and enough to busy every shuffle partition."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(-(-total // text_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pack_blocks(ids: np.ndarray, row_keys: np.ndarray, owner: np.ndarray, found: np.ndarray, dealt: np.ndarray) -> pa.Table:
    """One row for each bucket in ``dealt``, with the 64-bit values ``found`` that go there.

    ``owner`` gives each value's place in ``ids`` and ``row_keys``, in ascending order.
    """
    order = np.argsort(dealt, kind="stable")
    buckets, first = np.unique(dealt[order], return_index=True)
    columns: list[list[bytes]] = [[], [], [], []]
    for here in np.split(order, first[1:]) if len(order) else []:
        rows, counts = np.unique(owner[here], return_counts=True)
        for column, values in zip(columns, (ids[rows], row_keys[rows], counts.astype(np.int32), found[here]), strict=True):
            column.append(values.tobytes())
    names = ["bucket", "ids", "row_keys", "counts", "found"]
    return pa.table([pa.array(buckets, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], names)


def read_column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The arrays in a binary column, joined."""
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])


def unpack_blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """ids, row_keys, owner and found of all blocks of one bucket."""
    ids, row_keys = read_column(table, "ids", np.int64), read_column(table, "row_keys", np.int64)
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), read_column(table, "counts", np.int32))
    return ids, row_keys, owner, read_column(table, "found", np.uint64)


def numbered(ids: np.ndarray, row_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same number for equal pairs, and whether a pair is the first of its number."""
    order = np.lexsort((row_keys, ids))
    new = np.concatenate(([True], (np.diff(ids[order]) != 0) | (np.diff(row_keys[order]) != 0)))
    numbers, first = np.empty(len(ids), np.int64), np.empty(len(ids), bool)
    numbers[order], first[order] = np.cumsum(new) - 1, new
    return numbers, first


def pack_marks(ids: np.ndarray, row_keys: np.ndarray, owner: np.ndarray, marks: np.ndarray, buckets: int) -> pa.Table:
    """``marks`` packed by the bucket that gathers their document's; equal rows send theirs once."""
    once = numbered(ids, row_keys)[1][owner]
    owner, marks = owner[once], marks[once]
    home = (mix(ids.view(np.uint64) ^ row_keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    return pack_blocks(ids, row_keys, owner, marks, home[owner])


def gather_marks(packed: DataFrame) -> DataFrame:
    """(_id, _key, marks) with one row for each document that has marks in ``packed``."""

    def gather(table: pa.Table) -> pa.Table:
        ids, row_keys, owner, found = unpack_blocks(table)
        numbers, first = numbered(ids, row_keys)
        order = np.argsort(numbers[owner], kind="stable")
        starts = np.flatnonzero(np.diff(numbers[owner[order]])) + 1
        rows = np.flatnonzero(first)[np.argsort(numbers[first])]
        marks = [m.tobytes() for m in np.split(found[order], starts)]
        return pa.table({"_id": ids[rows], "_key": row_keys[rows], "marks": pa.array(marks, pa.binary())})

    return packed.groupBy("bucket").applyInArrow(gather, "_id bigint, _key bigint, marks binary")


def shared_keys(docs: DataFrame, keys: Keys, buckets: int, later_only: bool) -> DataFrame:
    """(_id, _key, marks) of rows of ``docs`` whose text has keys that documents with another id hold.

    ``marks`` lists 64-bit keys: with ``later_only`` those that a smaller id
    holds, else those that any other id holds. Each row appears at most once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for row, key, text in zip(*(batch.column(c) for c in ("_id", "_key", "text")), strict=True):
                found, dealt = keys((text.as_py() or "").encode("utf-8", "replace"))
                if len(found):
                    found, first = np.unique(found, return_index=True)
                    held.append((row.as_py(), key.as_py(), found, (dealt[first] % np.uint64(buckets)).astype(np.int32)))
                    size += len(found)
                if size >= FLUSH_KEYS:
                    yield from blocks(held)
                    held, size = [], 0
        if held:
            yield from blocks(held)

    def blocks(held: list) -> list[pa.RecordBatch]:
        ids, row_keys = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        owner = np.repeat(np.arange(len(held), dtype=np.int32), [len(h[2]) for h in held])
        found, dealt = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
        return pack_blocks(ids, row_keys, owner, found, dealt).to_batches(max_chunksize=1)

    def meet(table: pa.Table) -> pa.Table:
        ids, row_keys, owner, found = unpack_blocks(table)
        order = np.argsort(found)
        start = np.flatnonzero(np.concatenate(([True], found[order][1:] != found[order][:-1])))
        owners = ids[owner[order]]
        smallest, largest = np.minimum.reduceat(owners, start), np.maximum.reduceat(owners, start)
        sizes = np.diff(np.append(start, len(order)))
        marked = np.repeat(smallest, sizes) < owners if later_only else np.repeat(smallest < largest, sizes)
        hits = np.sort(order[marked])
        return pack_marks(ids, row_keys, owner[hits], found[hits], buckets)

    rows = docs.select(order_id().alias("_id"), text_key().alias("_key"), "text")
    return gather_marks(rows.mapInArrow(pack, BLOCKS).groupBy("bucket").applyInArrow(meet, BLOCKS))


def with_marks(docs: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """Every row of ``docs`` with its ``marks``, null where it has none."""
    marks = stored(marks.toDF("_mark_id", "_mark_key", "marks"), name)
    rows = docs.withColumns({"_id": order_id(), "_key": text_key()})
    same = (F.col("_id") == F.col("_mark_id")) & (F.col("_key") == F.col("_mark_key"))
    return rows.join(marks, same, "left").drop("_mark_id", "_mark_key")


def read_marks(value: pa.Scalar) -> np.ndarray:
    """The 64-bit values of one row's ``marks``."""
    return np.frombuffer(value.as_py() or b"", np.uint64)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:size]) > 0
