"""Groups spelling variants by k-d trees over letter counts.

A word is a point that counts its letters. One letter added, dropped or replaced
moves the point by at most two steps, whatever the order of the letters, so the
words near a word lie in a small box around it. A k-d tree whose nodes know the box
of their points finds them without comparing all pairs; the order of the letters
then decides.

The vocabulary is dealt to tasks by the top of such a tree, cut from a bounded sample
of words. A word lives in one part and visits the later parts that its box touches, so
every pair of words meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

MIN_LETTERS = 6
MIN_COUNT = 5
# A near word is a word's form when it occurs this many times as often.
MORE_OFTEN = 5
# Words that one task compares.
PART_WORDS = 20_000
# The sample that places the cuts between parts; they only deal the work, every word is compared.
SAMPLE_WORDS = 50_000
LEAF_WORDS = 128
# Letters share a dimension where their code points agree in the low bits: a-z never do, accented letters may.
LETTERS = 32
STEPS = 2
# Letters of candidate pairs that are compared at once.
VERIFY_LETTERS = 4_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Node(NamedTuple):
    """A box of letter counts, with its two halves or, in a leaf, its points."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...]
    points: np.ndarray


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z lower-cased that have and occur at least so many letters and times."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def code_points(words: list[str]) -> np.ndarray:
    """The code points of words, a row each, filled up with zeros."""
    width = max(map(len, words), default=1)
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(words: list[str], length: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, and its length."""
    counts = np.zeros((len(words), LETTERS + 1), np.int32)
    # Words of one length at a time, so that a very long one widens no other's row.
    order = np.argsort(length, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        points = code_points([words[i] for i in rows])
        np.add.at(counts, (rows[:, None], points % LETTERS), 1)
    counts[:, LETTERS] = length
    return counts


def lengths(words: list[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


def build_tree(counts: np.ndarray, leaf: int, low: np.ndarray | None = None, high: np.ndarray | None = None) -> Node:
    """A k-d tree with at most ``leaf`` points in a leaf, unless they are equal.

    Boxes lie close around their points. With ``low`` and ``high`` they fill that
    box without gaps instead, so that points outside the tree have a place too.
    """

    def split(points: np.ndarray, low: np.ndarray, high: np.ndarray, fill: bool) -> Node:
        here = counts[points]
        if not fill and len(points):
            low, high = here.min(0), here.max(0)
        if len(points) > leaf:
            axis = int(here.var(0).argmax())
            cut = int(np.median(here[:, axis]))
            cut = min(cut, int(here[:, axis].max()) - 1)
            left = here[:, axis] <= cut
            if left.any() and not left.all():
                below, above = high.copy(), low.copy()
                below[axis], above[axis] = cut, cut + 1
                return Node(low, high, (split(points[left], low, below, fill), split(points[~left], above, high, fill)), points[:0])
        return Node(low, high, (), points)

    edge = np.zeros(counts.shape[1], np.int32)
    return split(np.arange(len(counts)), edge if low is None else low, edge if high is None else high, low is not None)


def reach(node: Node, counts: np.ndarray, steps: int, asked: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves whose box lies within ``steps`` of some of ``counts``, each with the rows that reach it."""
    asked = np.arange(len(counts)) if asked is None else asked
    here = counts[asked]
    away = np.maximum(node.low - here, 0).sum(1) + np.maximum(here - node.high, 0).sum(1)
    asked = asked[away <= steps]
    if len(asked):
        if not node.halves:
            yield node, asked
        for half in node.halves:
            yield from reach(half, counts, steps, asked)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each word of ``short`` becomes its partner in ``long`` by one letter replaced, or one added where that is longer.

    Both hold code points, ``short`` of words of one length and ``long`` of words of that length or one more.
    """
    size, shift = short.shape[1], long.shape[1] - short.shape[1]
    differ = short != long[:, :size]
    first = np.where(differ.any(1), differ.argmax(1), size)
    # After the first difference the rest must agree, moved by a place where a letter was added.
    rest = short != long[:, shift:]
    after = np.arange(size) >= first[:, None] + 1 - shift
    return (first < size + shift) & ~(rest & after).any(1)


def near_pairs(words: list[str], home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` that are one edit apart, each pair once; at least one word of a pair is at home."""
    length = lengths(words)
    counts = letter_counts(words, length)
    floats = counts.astype(np.float32)
    squares = (floats * floats).sum(1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def verify(candidates: list[tuple[np.ndarray, np.ndarray]]) -> None:
        a, b = (np.concatenate(side) for side in zip(*candidates))
        longer = length[a[0]] > length[b[0]]
        short, long = (code_points([words[i] for i in side]) for side in ((b, a) if longer else (a, b)))
        edit = one_edit(short, long)
        found.append((a[edit], b[edit]))

    for size in np.unique(length[home]):
        living = np.flatnonzero(home & (length == size))
        tree = build_tree(counts[living], LEAF_WORDS)
        for other in (size - 1, size, size + 1):
            # Words at home meet those of their length and the longer ones; the shorter ones have met them then.
            asking = np.flatnonzero((length == other) & (~home if other < size else True))
            candidates, held = [], 0
            for leaf, rows in reach(tree, counts[asking], STEPS):
                left, right = asking[rows], living[leaf.points]
                # Steps in different dimensions, so their squares add up to the same; products find them for all pairs at once.
                near = squares[left][:, None] + squares[right] - 2 * (floats[left] @ floats[right].T) <= STEPS
                i, j = np.nonzero(near)
                a, b = left[i], right[j]
                if other == size:
                    once = (a < b) | ~home[a]
                    a, b = a[once], b[once]
                if len(a):
                    candidates.append((a, b))
                    held += len(a)
                if held * size > VERIFY_LETTERS:
                    verify(candidates)
                    candidates, held = [], 0
            if candidates:
                verify(candidates)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def parts_tree(words: DataFrame, part_words: int = PART_WORDS) -> Node:
    """The cuts that deal ``words`` to parts of about ``part_words``."""
    total = words.count()
    sample = [r[0] for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]
    counts = letter_counts(sample, lengths(sample))
    edge = np.full(LETTERS + 1, np.iinfo(np.int32).max // 2, np.int32)
    return build_tree(counts, max(part_words * len(sample) // max(total, 1), 1), -edge, edge)


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(word, n_near, nearest) for every word of ``words`` that has others one edit away.

    ``nearest`` holds the most frequent of them: its n, and the word itself; of equally
    frequent ones the first in code-point order.
    """
    tree = parts_tree(words, part_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = {id(leaf): i for i, leaf in enumerate(_leaves(tree))}
        for batch in batches:
            if not batch.num_rows:
                continue
            found = batch.column("word").to_pylist()
            counts = letter_counts(found, lengths(found))
            reached = [(np.full(len(rows), leaves[id(leaf)], np.int32), rows) for leaf, rows in reach(tree, counts, STEPS)]
            part, rows = np.concatenate([p for p, _ in reached]), np.concatenate([r for _, r in reached])
            lives = np.empty(batch.num_rows, np.int32)
            for leaf, here in reach(tree, counts, 0):
                lives[here] = leaves[id(leaf)]
            later = part >= lives[rows]
            part, rows = part[later], rows[later]
            dealt = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(part == lives[rows]), *dealt.columns], ["part", "home", "word", "n"])

    def meet(table: pa.Table) -> pa.Table:
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        a, b = near_pairs(words, table["home"].to_numpy())
        word, other = np.concatenate((a, b)), np.concatenate((b, a))
        # The order of the code points, to choose between equally frequent words.
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        rows, first, count = np.unique(word, return_index=True, return_counts=True)
        best = other[first]
        return pa.table(
            {"word": pa.array([words[i] for i in rows], pa.string()), "n_near": count, "near_n": n[best], "near": pa.array([words[i] for i in best], pa.string())}
        )

    dealt = words.select("word", "n").mapInArrow(deal, "part int, home boolean, word string, n bigint")
    met = dealt.groupBy("part").applyInArrow(meet, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("nearest"))


def _leaves(node: Node) -> Iterator[Node]:
    if not node.halves:
        yield node
    for half in node.halves:
        yield from _leaves(half)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row (word, form) of ``forms``: where the chain of forms ends.

    Each round doubles the steps taken. A form is several times as frequent as its word, so chains are short.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = found.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return found
        found = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def word_forms(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least six letters and five occurrences in ``docs``.

    ``form`` is the most frequent word one edit away, where that is at least five
    times as frequent; ``root`` is the last word of the chain of forms, or the word itself.
    Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(word_counts(docs), "spelling-words")
    # Joined below more than once.
    near = stored(near_words(words), "spelling-near")
    form = F.when(F.col("nearest.n") >= MORE_OFTEN * F.col("n"), F.col("nearest"))
    forms = words.join(near, "word", "left").withColumn("form", form)
    known = forms.select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.n").alias("form_n"))
    found = known.join(roots(known.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
