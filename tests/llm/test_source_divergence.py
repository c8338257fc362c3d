"""The source audit against a plain version that counts everything in one place."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import source_divergence
from bazaarflow.llm.source_divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly(rows, least=10):
    count, seen, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ([v or "" for v in row] for row in rows):
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text)]
        for group in ((lang,), (lang, source)):
            count[group].update(terms)
        seen[lang].update(set(terms))
    for lang, source in [g for g in count if len(g) == 2]:
        kept = [t for t, n in seen[lang].items() if n >= least]

        def share(group):
            total = sum(count[group][t] for t in kept)
            return {t: 1 + 10**9 * (count[group][t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = share((lang, source)), share((lang,))
        others = {g[1]: share(g) for g in count if len(g) == 2 and g[0] == lang and g[1] != source}
        pairs = [(-sum(apart(own[t], q[t]) for t in kept), other.encode()) for other, q in others.items()]
        best = [(-apart(own[t], whole[t]), t.encode()) for t in kept if count[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
            out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcéß日XY", k=draw.randint(1, 3))) for _ in range(120)]
    rows = [("xx", "only empty", None), ("xx", "rare", "never again"), (None, None, "no name"), ("en", "empty", " 1 ")]
    for k in range(600):
        source = draw.choice(["a", "a", "a", "b", "c", "é", None])
        words = draw.choices(vocabulary[len(source or "") :: 2] if k % 3 else vocabulary, k=draw.randint(0, 40))
        rows.append((draw.choice(["en", "en", "de", None]), source, draw.choice([" ", "-", "1"]).join(words)))
    return rows + [("de", "b", "x" * 100_000)] * 12 + [("de", "c", "often " * 50_000)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, digest int")


def test_equals_counting_in_one_place(spark, rows):
    assert set(map(tuple, audit_sources(frame(spark, rows)).collect())) == plainly(rows)
    assert audit_sources(frame(spark, [])).count() == 0


def test_terms_that_share_a_digest_are_told_apart(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 50)
    found = audit_sources(frame(spark, rows), digest=lambda term: F.pmod(F.xxhash64(term), F.lit(13)))
    assert set(map(tuple, found.collect())) == plainly(rows)


def test_counts_handed_on_early_are_the_same(rows, monkeypatch):
    import pyarrow as pa

    columns = [[r[0] or "" for r in rows], [r[1] or "" for r in rows], [(r[2] or "").encode() for r in rows]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "text"])

    def total():
        found = Counter()
        for part in source_divergence._count_terms(iter([batch])):
            for row in part.to_pylist():
                found[row["lang"], row["source"], row["term"]] += row["occurrences"] * 1000 + row["documents"]
        return found

    whole = total()
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    assert total() == whole
