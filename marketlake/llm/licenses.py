"""Fuzzy search for short license notices.

A text is reduced to its lower-cased words with single spaces between them. Each
notice may be off by a few letters. A notice with k errors leaves one of k + 1 parts
of it untouched, so those parts serve as exact seeds: one automaton finds the seeds of
all notices in a single pass. Around each seed the regex library then matches the
whole notice with at most k errors, which gives the words it spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A notice's label, its lower-cased words, and how many letters may be missing, added or changed."""

    label: str
    text: str
    errors: int


# Names of licenses; these count as plain phrases too, where they stand without errors.
NAMES = (
    Notice("gpl", "gnu general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)
# Opening or telling sentences of license texts.
SENTENCES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("apache", "licensed under the apache license version 2 0", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 4),
    Notice("bsd", "bsd license", 1),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 4),
)
NOTICES = NAMES + SENTENCES

# A-Z become a-z; other ASCII characters than letters and digits become spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "array<struct<notice:int,first_word:bigint,words:int,errors:int>>"
_FOUND = pa.list_(pa.struct([("notice", pa.int32()), ("first_word", pa.int64()), ("words", pa.int32()), ("errors", pa.int32())]))

Match = tuple[int, int, int]  # start, end, errors


def firm_part(notice: Notice) -> int:
    """Length of the part that must stand as written: a short notice's first word, or "bit license" would name the MIT license."""
    return notice.text.index(" ") + 1 if notice.text.count(" ") < 6 else 0


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """Parts of the notice where errors may lie, one more than it may have errors, with their places."""
    first, parts = firm_part(notice), notice.errors + 1
    cuts = [first + (len(notice.text) - first) * i // parts for i in range(parts + 1)]
    return [(a, notice.text[a:b]) for a, b in zip(cuts, cuts[1:])]


def searcher(notices: tuple[Notice, ...]) -> Callable[[str], list[list[Match]]]:
    """A function that finds every notice in a text of single-spaced words that begins and ends with a space."""
    automaton = ahocorasick.Automaton()
    places: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        for at, seed in seeds(notice):
            places.setdefault(seed, []).append((i, at))
    for seed, uses in places.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()
    patterns = [
        regex.compile(rf"(?b)(?<= ){n.text[: firm_part(n)]}(?:{n.text[firm_part(n) :]}){{e<={n.errors}}}(?= )") for n in notices
    ]

    @lru_cache(maxsize=100_000)
    def verify(i: int, window: str) -> Match | None:
        found = patterns[i].search(window)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def search(text: str) -> list[list[Match]]:
        found: list[dict[int, Match]] = [{} for _ in notices]
        for end, (length, uses) in automaton.iter(text):
            for i, at in uses:
                _, words, errors = notices[i]
                start = end + 1 - length - at
                if start in found[i]:
                    continue
                if text.startswith(f" {words} ", start - 1):
                    found[i][start] = (start, start + len(words), 0)
                elif errors:
                    # With e errors the notice begins and ends up to e letters off; one more on each side shows the spaces.
                    low = max(start - errors - 1, 0)
                    match = verify(i, text[low : start + len(words) + errors + 1])
                    if match:
                        found[i].setdefault(low + match[0], (low + match[0], low + match[1], match[2]))
        return [_best(sorted(f.values())) for f in found]

    return search


def _best(matches: list[Match]) -> list[Match]:
    """Of overlapping matches the one with fewer errors, or the earlier one."""
    kept: list[Match] = []
    for match in matches:
        if not kept or match[0] >= kept[-1][1]:
            kept.append(match)
        elif match[2] < kept[-1][2]:
            kept[-1] = match
    return kept


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, found) of every row of ``docs``.

    ``found`` has an entry for each place of each notice: the notice's number, its
    first word in the document (from 0), the number of words it spans and its errors.
    The same words may serve several notices. A null text has no words. Repeated rows
    are judged one by one; other columns than doc_id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = searcher(notices)
        for batch in batches:
            counts, found = [], []
            for raw in batch.column("text").to_pylist():
                words = (raw or b"").translate(_PLAIN).split()
                text = f" {b' '.join(words).decode('latin-1')} "
                counts.append(len(words))
                places = sorted((start, i, end, errors) for i, matches in enumerate(search(text)) for start, end, errors in matches)
                found.append([])
                word = at = 0
                for start, i, end, errors in places:
                    word, at = word + text.count(" ", at, start), start
                    found[-1].append((i, word - 1, text.count(" ", start, end) + 1, errors))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, _FOUND)], ["doc_id", "n_words", "found"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id bigint, n_words bigint, found {FOUND}")


def _labels(found: Column, notices: tuple[Notice, ...]) -> Column:
    names = F.array(*[F.lit(n.label) for n in notices])
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(names, x["notice"])))))


def license_labels(docs: DataFrame) -> DataFrame:
    """The licenses that each row of ``docs`` names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain
    license names, written without errors. ``labels`` adds what the fuzzy search
    finds. ``score`` is 1 where a notice stands letter by letter, falls with the
    share of wrong letters in the best match, and is 0 without any.
    """
    lengths = F.array(*[F.lit(len(n.text)) for n in NOTICES])
    base = F.filter("found", lambda x: (x["notice"] < len(NAMES)) & (x["errors"] == 0))
    likeness = F.transform("found", lambda x: F.lit(1.0) - x["errors"] / F.get(lengths, x["notice"]))
    return find_notices(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["first_word"])).alias("last_word"),
        _labels(base, NOTICES).alias("base_labels"),
        _labels(F.col("found"), NOTICES).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "found",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document, with spans, labels and a score."""
    return license_labels(spark.read.parquet(f"{folder}/documents.parquet"))
