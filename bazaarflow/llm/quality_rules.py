"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents in which one share (symbols per word, repeated
words, ...) lies above a cutoff. A cutoff is used only if labelled documents
prove, by an exact binomial test, that it rejects at most ``max_false`` of the
good documents of its stratum. Cutoffs of one rule are tested from the loosest
to the tightest and testing stops at the first failure, which needs no
correction; the confidence left is divided between all rules and strata
(Bonferroni), so all cutoffs hold together. A stratum with too few labelled
documents proves nothing and gets no cutoff: its documents stay.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.handover import Handover
from .text_stats import with_counts


#: Shares that grow as a text gets worse (part, whole), each with its cutoffs from loose to tight.
RULES = {
    "symbols_per_word": (("n_symbols", "n_words"), [3, 2, 1.5, 1, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05]),
    "repeated_words": (("n_repeat_words", "n_words"), [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1]),
    "repeated_lines": (("n_dup_lines", "n_lines"), [0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]),
    "upper_case": (("n_upper", "word_chars"), [0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2]),
    "loud_marks": (("n_marks", "n_words"), [2, 1.5, 1, 0.75, 0.5, 0.35, 0.25, 0.15]),
}

#: Strata by length, since shares vary more in short texts: first word count of each.
LENGTH_BANDS = (0, 200, 1000)

MAX_FALSE = 0.02
CONFIDENCE = 0.95


def _value(rule: str) -> Column:
    part, whole = RULES[rule][0]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def length_band() -> Column:
    return F.lit(0) + sum((F.col("n_words") >= n).cast("int") for n in LENGTH_BANDS[1:])


def at_most_by_chance(hits: int, trials: int, rate: float) -> float:
    """Exact binomial probability of at most ``hits`` in ``trials``."""
    if trials == 0 or hits >= trials:
        return 1.0
    logs = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        for k in range(hits + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(
    cutoffs: list[float], good: int, bad: int, good_above: list[int], bad_above: list[int],
    max_false: float, chance: float,
) -> float | None:
    """Of the cutoffs proven safe, the one that best parts bad from good
    documents (the loosest of equals); None if it would catch nothing."""
    best, gain = None, 0.0
    for cutoff, false, caught in zip(cutoffs, good_above, bad_above):
        if false >= max_false * good or at_most_by_chance(false, good, max_false) > chance:
            break
        if bad and caught / bad - false / good > gain:
            best, gain = cutoff, caught / bad - false / good
    return best


def certified_cutoffs(
    stats: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE, confidence: float = CONFIDENCE
) -> dict[tuple[int, str], float]:
    """Cutoff per length band and rule, from ``labels`` (``doc_id``,
    ``quality`` 0 or 1; other rows are ignored). Only counts reach the driver:
    a row per band. Documents failing the base rules take no part."""
    known = stats.where(~base_failed()).join(
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct(), "doc_id"
    )
    sums = [F.count_if(F.col("quality") == q).alias(f"all_{q}") for q in (0, 1)]
    for name, (_, cutoffs) in RULES.items():
        sums += [
            F.count_if((F.col("quality") == q) & (_value(name) > c)).alias(f"{name}_{k}_{q}")
            for k, c in enumerate(cutoffs) for q in (0, 1)
        ]
    chance = (1 - confidence) / (len(RULES) * len(LENGTH_BANDS))
    chosen = {}
    for row in known.groupBy(length_band().alias("band")).agg(*sums).collect():
        for name, (_, cutoffs) in RULES.items():
            above = [[row[f"{name}_{k}_{q}"] for k in range(len(cutoffs))] for q in (0, 1)]
            cutoff = choose_cutoff(cutoffs, row["all_1"], row["all_0"], above[1], above[0], max_false, chance)
            if cutoff is not None:
                chosen[row["band"], name] = cutoff
    return chosen


def passes(cutoffs: dict[tuple[int, str], float]) -> Column:
    """True where neither the base rules nor a proven cutoff rejects the row."""
    rejected = [
        (length_band() == band) & (_value(name) > cutoff) for (band, name), cutoff in sorted(cutoffs.items())
    ]
    return ~reduce(lambda a, b: a | b, rejected, base_failed())


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per document: its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Rows that
    repeat a ``doc_id`` are judged one by one; other columns are ignored.
    """
    counted = with_counts(docs.select("doc_id", "text")).select("doc_id", "counts.*")
    stats = Handover(docs.sparkSession, "quality-rules").save(counted)
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), passes(certified_cutoffs(stats, labels)).alias("kept"),
    )


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``; null and empty
    texts go. Every text is counted twice where it lies, for the cutoffs and for
    its verdict: only counts are shuffled to the labels, never texts."""
    stats = with_counts(docs.select("doc_id", "text")).select("doc_id", "counts.*")
    cutoffs = certified_cutoffs(stats, labels)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    counted = with_counts(docs.select(whole), "doc.text")
    return counted.select("doc", "counts.*").where(passes(cutoffs)).select("doc.*")
