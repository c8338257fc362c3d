"""Fill-in-middle examples against a plain version that splits texts into lists."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from bazaarflow.llm.fill_middle import TokenSkipList, arrangement_digests, fill_in_middle, token_widths

ODD = [None, "", " ", "one", "one two", "É é x", "a<P>b", "ends with <", "<S", "S> begins", "👩‍👩‍👧 long", "a\x00b", "word " * 30_000]


def plainly(key, text):
    text, drawn = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in (0, 8, 16, 24)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(p) for p in (units[:first], units[first:second], units[second:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_by_lists_and_restored(spark):
    draw = random.Random(5)
    texts = ODD * 8 + ["".join(draw.choices("abYZ \n<PSM>é日👩1", k=draw.randrange(80))) for _ in range(300)]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(None, "no key", "", 1), (3, "same key", "", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, n bigint")
    rearranged = fill_in_middle(docs)
    key = lambda r: (r[0] is None, r[0] or 0, str(r[5]))
    want = sorted(((i, *plainly(i, text)) for i, text, *_ in rows), key=key)
    assert sorted(map(tuple, rearranged.collect()), key=key) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    restored = sorted(r.restored_sha256 for r in arrangement_digests(rearranged).collect())
    assert restored == sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text, *_ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_skip_list_finds_every_rank():
    for text in ("", "a", "a1" * 40_000, "é" * 33, "abc def " * 500):
        widths = token_widths(text.encode())
        tokens, ends = TokenSkipList(widths), np.concatenate([[0], np.cumsum(widths)]).astype(int)
        ranks = range(0, len(ends), max(1, len(ends) // 500))
        assert [tokens.position(r) for r in (*ranks, tokens.n)] == [*ends[list(ranks)], len(text)]
