"""Vectorised word hashing, the same on every executor."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# Matches in a text that has a word.
WORD = r"[^ \x09-\x0D]"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the words of ``raw``: runs without ASCII white space."""
    space = _SPACE[np.frombuffer(raw, np.uint8)]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    return edge[::2], edge[1::2]


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end of every word.

    Each eight bytes of a word are read as one number, so a word of any length
    takes a step for every eight bytes of the longest word.
    """
    start, end = word_bounds(raw)
    padded = np.frombuffer(raw + bytes(8), np.uint8)
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(raw) + 1,), (1,)) if raw else np.zeros(1, np.uint64)
    length = end - start
    hashes = mix(length.astype(np.uint64) + _BASE)
    at, left, open_ = start, length, np.arange(len(start))
    while len(open_):
        short = np.minimum(left, 8).astype(np.uint64)
        value = eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short))
        hashes[open_] = mix(hashes[open_] * _BASE + value)
        more = left > 8
        open_, at, left = open_[more], at[more] + 8, left[more] - 8
    return hashes, start, end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes; fewer words make one run, none make none.

    Runs of 1, 2, 4 and more words are hashed by joining two neighbours of half
    the length; those that add up to ``size`` make the result.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs, at = np.full(count, size, np.uint64), 0
    part, width = words, 1
    while True:
        if size & width:
            runs = mix(runs * _BASE + part[at : at + count])
            at += width
        if 2 * width > size:
            return runs
        part = mix(part[:-width] * _BASE + part[width:])
        width *= 2
