"""Severity of toxic text by cumulative-link (ordinal) regression.

A text has a grade from 0 (clean) up. One weight per word is shared by all
grades, and one threshold per grade cuts the weighted sum: the chance of a
grade above ``k`` is ``sigmoid(sum - threshold_k)``. Labels only say toxic or
not, so the grades of toxic training texts are told apart by how many of the
words typical of toxic texts they hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import lowest_hashes
from .words import per_text, utf8

# Labelled documents the model is fitted on, and words that get a weight.
FITTED_DOCUMENTS = 10_000
VOCABULARY = 1_000

PENALTY = 1e-5

#: Fewest typical words of each grade above 0.
GRADE_STARTS = (0, 2, 4)

#: Letters of a word's beginning that are features too, so that endings don't hide it.
BEGINNINGS = (4, 5, 6)

# Words whose weight a task keeps; the cache starts again beyond it.
CACHED_WORDS = 500_000

# Letters of any script are kept, A-Z lower-cased; everything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def distinct_words(text: bytes) -> set[bytes]:
    return set(text.translate(_LETTERS).split())


def word_features(word: bytes) -> list[bytes]:
    return [word + b" ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


class OrdinalModel:
    """``weights`` of word features and ascending ``thresholds`` between grades."""

    def __init__(self, weights: dict[bytes, float], thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def scorer(self) -> Callable[[bytes], tuple[float, float]]:
        """A function of one text: expected grade, and the chance of any grade above 0."""
        known: dict[bytes, float] = {}

        def weight(word: bytes) -> float:
            found = known.get(word)
            if found is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                found = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            return found

        def score(text: bytes) -> tuple[float, float]:
            total = sum(map(weight, distinct_words(text)))
            above = 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))
            return float(above.sum()), float(above[0])

        return score


def typical_features(texts: list[bytes], toxic: np.ndarray) -> dict[bytes, float]:
    """The features whose share of toxic texts most exceeds that of clean ones,
    with the z-score of the difference. A feature of fewer texts than a
    hundredth of the toxic ones is left out: copies of one text could make it
    look typical."""

    def features(text: bytes) -> set[bytes]:
        return {f for w in distinct_words(text) for f in word_features(w)}

    totals = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    in_toxic = Counter(f for text, t in zip(texts, toxic) if t == 1 for f in features(text))
    in_toxic = {f: n for f, n in in_toxic.items() if n >= max(4, 0.01 * totals[1])}
    in_clean = Counter(f for text, t in zip(texts, toxic) if t == 0 for f in features(text) & in_toxic.keys())
    scores = {}
    for feature, a in in_toxic.items():
        b = in_clean[feature]
        mean = (a + b) / sum(totals)
        spread = (mean * (1 - mean) * (1 / totals[0] + 1 / totals[1])) ** 0.5
        scores[feature] = (a / totals[1] - b / totals[0]) / max(spread, 1e-9)
    kept = sorted((f for f in scores if scores[f] > 4), key=lambda f: (-scores[f], f))[:VOCABULARY]
    return {f: scores[f] for f in kept}


def fit_ordinal(texts: list[bytes], toxic: np.ndarray, steps: int = 600, rate: float = 0.3) -> OrdinalModel:
    """Fit weights and thresholds by penalised likelihood. Without toxic (or
    clean) examples every text gets the same severity."""
    scores = typical_features(texts, toxic)
    place = {f: k for k, f in enumerate(scores)}
    known = [Counter(place[f] for w in distinct_words(t) for f in word_features(w) if f in place) for t in texts]
    whole_words = {k for f, k in place.items() if f.endswith(b" ")}
    hits = np.array([len(whole_words & features.keys()) for features in known], int)
    grades = np.where(toxic == 1, np.searchsorted(GRADE_STARTS, hits, side="right"), 0)

    rows = np.repeat(np.arange(len(known)), [len(features) for features in known])
    columns = np.array([k for features in known for k in features], int)
    times = np.array([n for features in known for n in features.values()], float)
    # Toxic texts are few, so each counts for more than a clean one.
    worth = np.where(toxic == 1, ((toxic == 0).sum() / max(1, (toxic == 1).sum())) ** 0.5, 1.0)[:, None]
    above = grades[:, None] > np.arange(len(GRADE_STARTS))
    weights, thresholds = np.zeros(len(place)), np.arange(1.0, len(GRADE_STARTS) + 1)
    squares = [np.full(len(weights), 1e-8), np.full(len(thresholds), 1e-8)]
    for _ in range(steps if len(texts) else 0):
        total = np.bincount(rows, weights[columns] * times, len(known))
        # Each threshold is a yes-or-no question answered with the same weighted sum.
        error = worth * (above - 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -50, 50))))
        slopes = [
            np.bincount(columns, error.sum(1)[rows] * times, len(weights)) / len(known) - PENALTY * weights,
            -error.mean(0),
        ]
        for values, slope, square in zip((weights, thresholds), slopes, squares):
            square += slope**2
            values += rate * slope / np.sqrt(square)
        thresholds[:] = np.maximum.accumulate(thresholds)
    return OrdinalModel({f: float(weights[k]) for f, k in place.items() if weights[k]}, thresholds)


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``severity`` (expected grade),
    ``toxic_chance`` and ``toxic`` (chance of one half or more).

    At most ``FITTED_DOCUMENTS`` labelled documents (``toxic`` 0 or 1) train the
    model; all documents are graded by their whole text. Null and empty texts
    hold no words and get the lowest severity. Repeated rows are graded alike;
    other columns are ignored.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = lowest_hashes(known, FITTED_DOCUMENTS, "doc_id")
    sample = docs.select("doc_id", utf8("text").alias("body")).join(chosen, "doc_id").select("body", "toxic").toPandas()
    model = fit_ordinal([bytes(t) for t in sample["body"]], sample["toxic"].to_numpy(int))

    graded = per_text(model.scorer, "severity double, toxic_chance double")
    found = docs.select("doc_id", graded(utf8("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumn("toxic", F.col("toxic_chance") >= 0.5)
