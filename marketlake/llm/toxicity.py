"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The features of a text are its distinct words and their first letters, hashed.
One weight for each feature is shared by all grades; ordered thresholds separate
the grades: ``P(grade > k) = sigmoid(w . x - threshold_k)``. The sum of these
probabilities is the expected severity. Only features whose share among toxic
texts clearly exceeds that among clean ones enter the model, and a penalty on
their weights, which are never negative, thins them further. Long clean texts
therefore gather nothing, and no harmless words make up for an insult.

The model is fitted on at most ``MAX_LABELLED`` labelled documents, half of them
toxic, chosen by a hash of their id. Every document is scored, over its whole
text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import put_back, set_aside

FEATURES = 1 << 18
PREFIXES = (4, 5, 6)
MAX_COUNT = 5
MAX_LABELLED = 6000
MIN_DOCUMENTS = 5
MIN_DEVIATIONS = 4.0
CLEAN_SHARE = 0.8
MAX_CLEAN_LOSS = 0.002
CACHED_WORDS = 500_000
_MARKS = ".,;:!?*%$#&()[]{}<>|\"'`~_-+=/\\"


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself, and its first letters where it is longer."""
    word = word.strip(_MARKS).lower()
    if not word:
        return []
    parts = [f"={word}", *(f"{n}{word[:n]}" for n in PREFIXES if len(word) >= n)]
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def text_features(text: str | None) -> np.ndarray:
    """The features of a text's distinct words, as ``count * FEATURES + feature``; counts end at ``MAX_COUNT``."""
    found = [f for w in set((text or "").split()) for f in word_features(w)]
    features, counts = np.unique(np.array(found, np.int64), return_counts=True)
    return (np.minimum(counts, MAX_COUNT) * FEATURES + features).astype(np.int32)


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, the ordered thresholds between grades, and the severity above which a text is toxic."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]
    limit: float = 0.5

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade for the weighted feature sums of texts."""
        return sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds)


def telling_features(features: np.ndarray, in_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features whose share among toxic texts exceeds that among clean ones by at least ``MIN_DEVIATIONS`` standard errors.

    ``features`` lists each text's features once, ``in_toxic`` says where their text is toxic.
    """
    here, there = np.bincount(features[in_toxic], minlength=FEATURES), np.bincount(features[~in_toxic], minlength=FEATURES)
    n_here, n_there = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    overall = (here + there) / (n_here + n_there)
    error = np.sqrt(np.maximum(overall * (1 - overall), 1e-12) * (1 / n_here + 1 / n_there))
    apart = (here / n_here - there / n_there) / error
    return np.flatnonzero((here + there >= MIN_DOCUMENTS) & (apart >= MIN_DEVIATIONS))


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> SeverityModel:
    """Cumulative-link regression by accelerated proximal gradient steps."""
    classes = int(grades.max(initial=0)) + 1
    if classes < 2 or len(np.unique(grades)) < 2:
        return SeverityModel({}, (np.inf,))
    codes = np.concatenate(texts)
    rows, features = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts]), codes % FEATURES
    used = telling_features(features, grades[rows] > 0, grades > 0)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    known = place[features] >= 0
    rows, columns, values = rows[known], place[features[known]], (codes[known] // FEATURES).astype(float)

    # Clean texts count for CLEAN_SHARE of the whole, whatever their share of the labels.
    weight = np.where(grades == 0, CLEAN_SHARE / max(1, (grades == 0).sum()), (1 - CLEAN_SHARE) / max(1, (grades > 0).sum()))
    above = grades[:, None] > np.arange(classes - 1)
    w, cuts = np.zeros(len(used)), np.linspace(0.5, 1.5, classes - 1)
    ahead, ahead_cuts, pace = w, cuts, 1.0
    # A step may be as long as the steepest direction of the features allows.
    steepest, direction = 1.0, np.ones(len(used)) / math.sqrt(max(1, len(used)))
    for _ in range(30):
        turned = np.bincount(columns, (weight * np.bincount(rows, direction[columns] * values, len(texts)))[rows] * values, len(used))
        steepest = max(float(np.linalg.norm(turned)), 1e-9)
        direction = turned / steepest
    rate = 1 / (0.5 * steepest + 0.5)
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns] * values, len(texts))
        # P(y = k) is the difference of two neighbouring curves; this is the slope of its logarithm.
        curve = 1 / (1 + np.exp(np.clip(ahead_cuts - score[:, None], -30, 30)))
        full = np.concatenate((np.ones((len(texts), 1)), curve, np.zeros((len(texts), 1))), axis=1)
        at = np.arange(len(texts))
        likely = np.maximum(full[at, grades] - full[at, grades + 1], 1e-12)
        slope = full * (1 - full)
        upper, lower = slope[at, grades] / likely * weight, slope[at, grades + 1] / likely * weight
        gradient = np.bincount(columns, (lower - upper)[rows] * values, len(used))
        cut_gradient = np.array([upper[grades == k + 1].sum() - lower[grades == k].sum() for k in range(classes - 1)])
        moved = ahead - rate * gradient
        new = np.maximum(moved - rate * penalty, 0)
        new_cuts = np.maximum.accumulate(ahead_cuts - rate * cut_gradient)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_cuts = new + (pace - 1) / next_pace * (new - w), new_cuts + (pace - 1) / next_pace * (new_cuts - cuts)
        w, cuts, pace = new, new_cuts, next_pace
    kept = np.flatnonzero(w)
    model = SeverityModel({int(used[k]): float(w[k]) for k in kept}, tuple(float(c) for c in cuts))
    clean = np.sort(model.severity(np.bincount(rows, w[columns] * values, len(texts)))[grades == 0])
    limit = clean[min(len(clean) - 1, math.ceil((1 - MAX_CLEAN_LOSS) * len(clean)))] + 1e-3
    return replace(model, limit=float(limit))


def grade_flags(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Severity grades from yes/no labels: 0 for clean, 1 and 2 for toxic texts.

    A toxic text is grade 2 when features found in toxic texts only make up more
    of it than of the median toxic text.
    """
    seen = np.zeros((2, FEATURES), np.int64)
    for codes, flag in zip(texts, toxic, strict=True):
        seen[int(flag == 1), codes % FEATURES] += 1
    telling = (seen[0] == 0) & (seen[1] >= MIN_DOCUMENTS)
    share = np.array([telling[codes % FEATURES].mean() if len(codes) else 0.0 for codes in texts])
    middle = np.median(share[toxic == 1]) if (toxic == 1).any() else 0.0
    return np.where(toxic == 1, np.where(share > middle, 2, 1), 0)


def labelled_features(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and toxic flags of at most ``max_labelled`` labelled documents, half of them toxic where there are enough."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2) for k in (0, 1)]
    # Two integers for each of at most max_labelled rows: small enough to broadcast at any input size.
    rows = F.broadcast(chosen[0].union(chosen[1]))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t).tobytes())

    found = docs.select("doc_id", "text").join(rows, "doc_id").select("toxic", features("text").alias("features")).toArrow()
    return [np.frombuffer(f.as_py(), np.int32) for f in found["features"]], found["toxic"].to_numpy()


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """The model for documents whose ``labels`` (doc_id, toxic 0 or 1) are known; without both kinds of label nothing is toxic."""
    texts, toxic = labelled_features(docs, labels, max_labelled)
    if not texts:
        return SeverityModel({}, (np.inf,))
    return fit_ordinal(texts, grade_flags(texts, toxic))


class _KnownFeatures(dict):
    """The features of each word that have a weight; few words have any."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        known = tuple(f for f in word_features(word) if f in self.weights)
        if len(self) < CACHED_WORDS:
            self[word] = known
        return known

    def score(self, text: str | None) -> float:
        """Weighted sum of the text's features, counted as ``text_features`` does for fitting."""
        found = Counter(chain.from_iterable(map(self.__getitem__, set((text or "").split()))))
        return sum(self.weights[f] * min(n, MAX_COUNT) for f, n in found.items())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade of the whole ``text``; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _KnownFeatures(shared.value.weights)
        for texts in batches:
            yield pd.Series(shared.value.severity(np.array([known.score(t) for t in texts], float)))

    return docs.withColumn("severity", severity("text"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose severity lies above the model's limit, which at most 1 in 500 labelled clean texts exceeds."""
    model = fit_severity(docs, labels)
    kept = score_severity(set_aside(docs, "text"), model).filter(F.col("severity") <= model.limit)
    return kept.select(*put_back(kept, docs.columns, "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document: doc_id, severity, grade, toxic.

    The grade is 0 for a document that is not toxic, 1 for a toxic and 2 for a severe one.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_severity(docs, model)
    toxic = F.col("severity") > model.limit
    grade = F.when(toxic, F.greatest(F.round("severity").cast("int"), F.lit(1))).otherwise(0)
    return scored.select("doc_id", "severity", grade.alias("grade"), toxic.alias("toxic"))
