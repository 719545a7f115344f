"""Packs whole documents into fixed-length training sequences of similar content.

Each document becomes a hashed vector of its words, projected to three
dimensions. A Hilbert curve orders these points so that neighbours on the curve
are neighbours in content. Documents are range-sorted by their place on the
curve, tokenised, and cut into sequences one after another, so no token is lost
and none is padding except by choice of the reader: what is left at the end of a
partition fills sequences whose lengths are powers of two.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.storage import order_id, stored, text_key

SEQUENCE = 4096
DIMENSIONS, BITS = 3, 16
END_ID = 2
CACHED_WORDS = 600_000
# Texts encoded together, so that the words they share are looked up in the tokenizer once.
ENCODED_CHARS = 2_000_000

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of integers below ``2**bits``) on the Hilbert curve, by Skilling's transform."""
    x = points.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            turned = (x[:, d] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(turned, low, swap)
            x[:, d] ^= swap
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, dims - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    keys = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            keys = keys << 1 | (x[:, d] >> bit & 1)
    return keys


def content_points(texts: list[str | None], bits: int = BITS) -> np.ndarray:
    """Grid points of texts: a random projection of their distinct hashed words, spread evenly over the grid."""
    directions = np.random.default_rng(11).standard_normal((1 << 16, DIMENSIONS))
    points = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        words = set((text or "").encode("utf-8", "replace").lower().split())
        if words:
            hashed = np.fromiter(map(crc32, words), np.uint32, len(words)) & 0xFFFF
            points[i] = directions[hashed].sum(axis=0) / math.sqrt(len(words))
    return np.minimum((1 / (1 + np.exp(-1.7 * points)) * (1 << bits)).astype(np.int64), (1 << bits) - 1)


class WordEncoder:
    """Token ids of whole texts, with the ids of frequent words kept.

    Where a tokenizer drops white space, the ids of a text are those of its
    words in turn. Other tokenizers encode each text as a whole.
    """

    _PUNCTUATION = ".,;:!?*%$#&)"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("some words\nhere") == ids("some") + ids("words") + ids("here")
        # Where the tokenizer ignores case, words that differ in the case of A-Z are kept once.
        self.lower = ids("ABCDEFGHIJKLM NOPQRSTUVWXYZ") == ids("abcdefghijklm nopqrstuvwxyz")
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, new: set[str]) -> None:
        # A closing run of punctuation is split off by the tokenizer anyway.
        cut = {w: w.rstrip(self._PUNCTUATION) for w in new}
        cut = {w: (stem, w[len(stem) :]) for w, stem in cut.items() if stem != w and stem.isalpha()}
        need = list({p for w in new for p in cut.get(w, (w,)) if p not in self.known})
        if need:
            found = self.tokenizer.encode(need, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            bounds = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(need) + 1))
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(need, bounds[:-1], bounds[1:], strict=True))
        self.known.update((w, self.known[stem] + self.known[tail]) for w, (stem, tail) in cut.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, little-endian and 32-bit."""
        if not self.by_word:
            found = (self.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts)
            return [np.array(ids, "<u4").tobytes() for ids in found]
        if self.lower:
            texts = [(text or "").encode("utf-8", "replace").lower().decode() for text in texts]
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            # Frequent words came first, so the older half is the better one.
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encode_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        """(doc_id, ids) of rows (doc_id, text), some texts at a time."""
        held: list[tuple[int | None, str | None]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                held.append((doc_id.as_py(), text.as_py()))
                size += len(held[-1][1] or "")
                if size >= ENCODED_CHARS:
                    yield from zip([i for i, _ in held], self.encode([t for _, t in held]), strict=True)
                    held, size = [], 0
        yield from zip([i for i, _ in held], self.encode([t for _, t in held]), strict=True)


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    key = crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def pack(documents: Iterator[tuple[int | None, bytes]], length: int, first_sequence: int) -> Iterator[tuple]:
    """Cut (doc_id, ids) in turn into pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Every sequence is full but the last ones, which hold what is left in
    lengths that are powers of two.
    """
    sequence, offset, held = first_sequence, 0, []
    for doc_id, ids in documents:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(length - offset, total - start)
            held.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], total, sequence, offset))
            start, offset = start + size, offset + size
            if offset == length:
                yield from held
                sequence, offset, held = sequence + 1, 0, []
    left, room, offset = sum(p[2] for p in held), 0, 0
    for doc_id, start, size, ids, total, _, _ in held:
        done = 0
        while done < size:
            if not room:
                room, offset = 1 << (left.bit_length() - 1), 0
                left -= room
            part = min(room, size - done)
            yield doc_id, start + done, part, ids[4 * done : 4 * (done + part)], total, sequence, offset
            done, room, offset = done + part, room - part, offset + part
            sequence += not room


def pack_documents(docs: DataFrame, definition: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document in sequences of at most ``length`` tokens.

    ``definition`` is the JSON text of a tokenizer. Each document is its ids and
    then ``end_id``; a null text is empty and gives that id alone. ``ids`` are
    little-endian 32-bit numbers, ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's. Documents with equal texts lie next to each
    other in id order; rows may repeat. Columns but doc_id and text are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("bigint")
    def curve(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(content_points(texts.tolist())))

    # Stored, as the rows are read twice: to sample the bounds of the ranges, and to sort.
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", curve("text").alias("_curve"), order_id().alias("_id"), text_key().alias("_key"))
    order = ["_curve", "_id", "_key"]
    ordered = stored(keyed, "curve-keys").repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        documents = ((doc_id, ids + end) for doc_id, ids in encoder.encode_rows(batches))
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows = []
        for piece in pack(documents, length, TaskContext.get().partitionId() << 32):
            rows.append(piece)
            if len(rows) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return ordered.mapInArrow(cut, PIECES)


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = pack_documents(docs, tokenizer_definition())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
