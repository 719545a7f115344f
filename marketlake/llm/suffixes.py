"""Induced sorting of the suffixes of a text, with queues on disk.

Suffixes that begin at a local minimum of the text are sorted first. They induce
the order of all others: the suffix before a sorted one follows from its first
character alone. Suffixes wait for their character's turn in a priority queue,
whose waiting part goes to a temporary file when it outgrows its memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

QUEUE_BYTES = 64 << 20


class CharacterQueue:
    """Suffixes by first character, each character's in the order they came; the excess waits on disk."""

    def __init__(self, memory: int = QUEUE_BYTES):
        self.memory, self.used = memory, 0
        self.waiting: dict[int, list] = {}
        self.file = None

    def push(self, characters: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(characters, kind="stable")
        characters, suffixes = characters[order], suffixes[order]
        cuts = np.flatnonzero(np.diff(characters)) + 1
        for part, first in zip(np.split(suffixes, cuts), np.concatenate(([0], cuts)), strict=True):
            if len(part):
                self.waiting.setdefault(int(characters[first]), []).append(part)
                self.used += part.nbytes
        if self.used > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.waiting.values():
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.file.tell(), len(part), part.dtype)
                    self.file.write(part.tobytes())
        self.used = 0

    def pop(self, character: int) -> np.ndarray:
        parts = self.waiting.pop(character, [])
        for k, part in enumerate(parts):
            if isinstance(part, np.ndarray):
                self.used -= part.nbytes
            else:
                self.file.seek(part[0])
                parts[k] = np.frombuffer(self.file.read(part[1] * part[2].itemsize), part[2])
        return np.concatenate(parts) if parts else np.array([], np.int32)

    def close(self) -> None:
        if self.file:
            self.file.close()


def sorted_minima(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes that follow each, eight at a time where the bytes before are equal."""
    padded = np.concatenate((text, np.zeros(depth + 8, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(text) + depth,), (1,))
    starts, tied = starts.copy(), np.arange(len(starts))
    first = np.arange(len(starts)) == 0
    for at in range(0, depth, 8):
        here = starts[tied]
        keys = eights[here + at].astype(np.uint64)
        by_key = np.argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[by_key] = np.cumsum(np.diff(keys[by_key], prepend=keys[by_key[:1]]) != 0)
        order = np.argsort(np.cumsum(first[tied]) << 32 | ranks)
        starts[tied], ranks = here[order], ranks[order]
        first[tied[1:]] |= np.diff(ranks) != 0
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
    return starts


def suffix_order(raw: np.ndarray, depth: int, memory: int = QUEUE_BYTES) -> np.ndarray:
    """Starts of all suffixes of the bytes ``raw``, ordered by at least their first ``depth`` bytes.

    As no more than ``depth`` bytes count, one level of induction is enough.
    """
    size = len(raw)
    if not size:
        return np.array([], np.int32)
    text = np.concatenate((raw.astype(np.int16) + 1, [0]))
    # A suffix rises when its first differing neighbour is larger; the end of the text is the smallest suffix.
    change = np.flatnonzero(np.diff(text))
    rises = np.append(text[change] < text[change + 1], True)[np.searchsorted(change, np.arange(size + 1))]
    minima = (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(np.int32)
    minima = sorted_minima(raw, minima[minima < size], depth)
    seeds = np.split(minima, np.searchsorted(text[minima], np.arange(1, 257)))

    falling: list[list[np.ndarray]] = [[] for _ in range(257)]
    queue = CharacterQueue(memory)
    queue.push(text[size - 1 : size], np.array([size - 1], np.int32))
    for character in range(1, 257):
        batch = queue.pop(character)
        while len(batch):
            falling[character].append(batch)
            before = batch[batch > 0] - 1
            before = before[~rises[before]]
            same = text[before] == character
            queue.push(text[before[~same]], before[~same])
            batch = before[same]
        before = seeds[character][seeds[character] > 0] - 1
        queue.push(text[before], before)
    queue.close()

    ordered: list[np.ndarray] = []
    queue = CharacterQueue(memory)
    for character in range(256, 0, -1):
        rising, batch = [], queue.pop(character)
        while len(batch):
            rising.append(batch)
            before = batch[batch > 0] - 1
            before = before[rises[before]]
            same = text[before] == character
            queue.push(text[before[~same]], before[~same])
            batch = before[same]
        last = np.concatenate(falling[character])[::-1] if falling[character] else np.array([], np.int32)
        before = last[last > 0] - 1
        before = before[rises[before]]
        queue.push(text[before], before)
        ordered += [*rising, last]
    queue.close()
    return np.concatenate(ordered)[::-1]
