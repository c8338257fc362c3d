"""Quality score by a generalised additive model with pairwise interactions.

Each feature is cut into bins. Boosting goes round the features in turn and
adds a shallow tree over one feature's bins at a time, so that every feature
ends up with one lookup table of log odds; then the same is done for the pairs
of features that explain most of what is left. A document's score is the sum
of the table entries of its bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.handover import Handover
from .text_stats import with_counts
from .sampling import lowest_hashes

# Labelled documents the tables are fitted on.
FITTED_DOCUMENTS = 40_000

BINS = 32
ROUNDS = 120
PAIRS = 5
RATE = 0.15
LEAST_IN_LEAF = 10

#: Shares and sizes computed from the counts of a text.
FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "distinct_words": "try_divide(n_distinct_words, n_words)",
    "upper_case": "try_divide(n_upper, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "loud_marks": "try_divide(n_marks, n_words)",
    "line_length": "try_divide(n_words, n_lines)",
}


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of each text; shares of nothing are 0."""
    counted = with_counts(docs.select("doc_id", "text")).select("doc_id", "counts.*")
    return counted.select("doc_id", *[F.coalesce(F.expr(e), F.lit(0.0)).alias(name) for name, e in FEATURES.items()])


@dataclass
class AdditiveModel:
    """Bin edges per feature, log odds per bin, and tables of feature pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        odds = self.start + sum(table[at[:, k]] for k, table in enumerate(self.tables))
        for (a, b), table in self.pairs.items():
            odds = odds + table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-odds))


def _leaves(slopes: np.ndarray, weights: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree over ordered bins with up to 2**depth leaves."""
    ends = [np.cumsum(x) for x in (slopes, weights, counts)]
    if depth and len(slopes) > 1:
        (s, w, n), (all_s, all_w, all_n) = [e[:-1] for e in ends], [e[-1] for e in ends]
        gain = s**2 / (w + 1) + (all_s - s) ** 2 / (all_w - w + 1) - all_s**2 / (all_w + 1)
        gain[(n < LEAST_IN_LEAF) | (all_n - n < LEAST_IN_LEAF)] = 0
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-6:
            halves = (slice(None, cut), slice(cut, None))
            return np.concatenate([_leaves(slopes[h], weights[h], counts[h], depth - 1) for h in halves])
    return np.full(len(slopes), ends[0][-1] / (ends[1][-1] + 1))


def _quadrants(slopes: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of both features at once: gain and the four Newton steps."""
    s, w = (x.cumsum(0).cumsum(1) for x in (slopes, weights))

    def four(x: np.ndarray) -> np.ndarray:
        right, below = x[:, -1:] - x, x[-1:, :] - x
        return np.stack([x, right, below, x[-1, -1] - x - right - below])

    parts_s, parts_w = four(s), four(w)
    gain = (parts_s**2 / (parts_w + 1)).sum(0)[:-1, :-1]
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    steps = parts_s[:, a, b] / (parts_w[:, a, b] + 1)
    table = np.empty_like(slopes)
    table[: a + 1, : b + 1], table[: a + 1, b + 1 :], table[a + 1 :, : b + 1], table[a + 1 :, b + 1 :] = steps
    return float(gain[a, b]), table


def fit_additive(values: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Fit the tables to rows of feature values and labels 0 or 1. With one
    kind of label only, the score is constant."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    sizes = [len(e) + 1 for e in edges]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(n) for n in sizes], {})
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(values)
    odds = np.full(len(labels), model.start)

    def state() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return labels - chance, chance * (1 - chance)

    counts = [np.bincount(at[:, k], minlength=n) for k, n in enumerate(sizes)]
    for _ in range(rounds):
        for k, n in enumerate(sizes):
            slope, weight = state()
            step = RATE * _leaves(np.bincount(at[:, k], slope, n), np.bincount(at[:, k], weight, n), counts[k], 2)
            model.tables[k] += step
            odds += step[at[:, k]]

    def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell, shape = at[:, a] * sizes[b] + at[:, b], (sizes[a], sizes[b])
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in state())

    able = [k for k, n in enumerate(sizes) if n > 1]
    gains = {pair: _quadrants(*grids(*pair))[0] for pair in combinations(able, 2)}
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 4):
        for (a, b), table in model.pairs.items():
            step = RATE * _quadrants(*grids(a, b))[1]
            table += step
            odds += step[at[:, a], at[:, b]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, cutoff: float = 0.7) -> DataFrame:
    """A row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    is better) and ``predicted`` (1 from ``cutoff`` on).

    A quarter of the documents, by CRC-32 of ``doc_id`` as text, is held out:
    their labels are never learned from. Of the other labelled documents, at
    most ``FITTED_DOCUMENTS`` train the model. Only counts of the text are
    features; null and empty texts score as texts without words. Without any
    label the score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    work = Handover(docs.sparkSession, "quality-model")
    features = work.save(quality_features(docs).withColumn("held_out", held_out))
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    learned = features.where(~F.col("held_out")).join(known, "doc_id")
    sample = lowest_hashes(learned, FITTED_DOCUMENTS, "doc_id").select(*FEATURES, "quality").toPandas()
    model = fit_additive(sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    scored = features.select("doc_id", "held_out", score(*FEATURES).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
