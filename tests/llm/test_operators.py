"""Each corpus operator against a plain version of itself, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from bazaarflow.llm.byte_bpe import BpeTransducer, encode_documents, token_digests
from bazaarflow.llm.exact_dedup import drop_copies, exact_groups
from bazaarflow.llm.jaccard_join import (
    _candidates, _links, close_pairs, drop_near_copies, may_link, near_groups, odd_bins, part_keys, spanning_pairs,
)
from bazaarflow.llm.main_text import extract_pages, main_text
from bazaarflow.llm.quality_model import score_quality
from bazaarflow.llm.quality_rules import at_most_by_chance, drop_poor, judge_quality
from bazaarflow.llm.queries import URL_RULES, rank_file
from bazaarflow.llm.secret_spans import SpanFinder, find_secrets, find_spans, fit_field
from bazaarflow.llm.source_mix import keep_mixed, mix_sources
from bazaarflow.llm.toxicity import grade_toxicity
from bazaarflow.llm.url_filter import judge_urls, suffix_figures
from bazaarflow.sinks.handover import Handover

DOCS = "doc_id bigint, text string, source string, digest string, node bigint"
ODD = [None, "", " \n\t", "one", "one two", "One TWO", "É é x", "a\x1cb c", "x " * 30_000]


def documents(spark, texts, sources=("a",)):
    """Rows with columns named like some that the operators make themselves."""
    rows = [(k, t, sources[k % len(sources)], "d", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, int(k % 3 > 0), int(k % 5 == 0)) for k in range(300)],
                                 "doc_id bigint, quality int, toxic int")


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def joined(texts, size, percent):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_groups_equal_all_pairs(spark, size, percent):
    draw = random.Random(size)
    texts = list(ODD)
    for length in (4, 12, 40, 150, 400):
        base = prose(draw, length).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(length)] = prose(draw, 1)
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(docs, size, percent).collect()}
    want = joined(texts, size, percent)
    assert got == want
    if size == 5:
        kept = drop_near_copies(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {k for k, (_, first) in want.items() if k == first}


@pytest.mark.parametrize("percent", [30, 50, 70, 80, 90])
def test_linked_sets_of_any_sizes_share_a_key(percent):
    draw = np.random.default_rng(percent)
    for size in range(1, 120):
        larger = draw.integers(0, 1 << 63, size).astype(np.uint64)
        smaller = larger[: -(-percent * size // 100)]
        assert np.intersect1d(part_keys(np.sort(larger), percent), part_keys(np.sort(smaller), percent)).size


@pytest.mark.parametrize("percent", [30, 50, 80, 90])
def test_bins_rule_out_unlike_sets_and_no_linked_ones(percent):
    draw = np.random.default_rng(percent)
    for size in (1, 2, 30, 64, 65, 120, 300, 2000):
        larger = draw.integers(0, 1 << 63, size).astype(np.uint64)
        smaller = larger[: -(-percent * size // 100)]
        other = np.append(draw.integers(0, 1 << 63, size).astype(np.uint64), larger[:1])
        sets = [larger, smaller, other]
        found = may_link(np.array([len(s) for s in sets]), [odd_bins(s).view(np.uint64) for s in sets], percent)
        assert found[:2].all()
        assert percent < 80 or size < 30 or not found[2]


def test_texts_with_one_sentence_in_common_are_no_candidates(spark):
    draw = np.random.default_rng(7)
    sets = [np.append(draw.integers(0, 1 << 63, 200), 5).astype(np.uint64) for _ in range(20)]
    sets.append(sets[3][1:])
    sketch = spark.createDataFrame(
        [(k, len(s), odd_bins(s).tolist()) for k, s in enumerate(sets)], "node bigint, n_shingles bigint, bins array<bigint>"
    )
    regions = spark.createDataFrame([(0, k) for k in range(1, 21)], "pivot bigint, node bigint")
    found = _candidates(regions, sketch, 80, Handover(spark, "test-candidates")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 3), (0, 20)]


@pytest.mark.parametrize("percent,size", [(90, 10), (80, 5)])
def test_chain_at_the_threshold_holds_around_any_pivot(spark, percent, size):
    whole = list(range(size))
    sets = spark.createDataFrame([(1, whole[:-1]), (2, whole), (3, whole[1:])], "node bigint, shingles array<bigint>")
    for pivot in (1, 2, 3):
        regions = spark.createDataFrame([(pivot, k) for k in (1, 2, 3) if k != pivot], "pivot bigint, node bigint")
        links = _links(regions, sets, percent, Handover(spark, "test-links")).collect()
        assert {frozenset(link) for link in links} == {frozenset((1, 2)), frozenset((2, 3))}


def test_links_of_a_tile_are_a_forest():
    square = [(0, 1), (1, 2), (2, 3), (0, 3), (0, 2), (5, 6)]
    assert list(spanning_pairs(iter(square), 7)) == [(0, 1), (1, 2), (2, 3), (5, 6)]
    copies = [np.arange(100) for _ in range(300)]
    assert len(list(spanning_pairs(close_pairs(copies, np.arange(300), 80), 300))) == 299


def test_exact_groups_and_what_stays(spark):
    texts = [*ODD, "Same", "sAME", "same", "É", "é"] + ["often"] * 40
    docs = documents(spark, texts)
    plain = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    last, sizes = {t: k for k, t in enumerate(plain)}, Counter(plain)
    for r in exact_groups(docs).collect():
        t = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (last[t], sizes[t], r.doc_id == last[t])
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())


def test_tokens_equal_tiktoken_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    from bazaarflow.llm.byte_bpe import SPLIT, pack_ids, read_ranks

    draw = random.Random(3)
    texts = [*ODD, "It's  1234 café\n\n  naïve—日本語 🎉!?", *(prose(draw, 50) for _ in range(20))]
    texts += ["".join(chr(draw.randrange(1, 0x500)) for _ in range(40)) for _ in range(50)]
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    docs = documents(spark, texts)
    for r in token_digests(docs, rank_file()).collect():
        text = texts[r.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(pack_ids(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    first = encode_documents(docs, rank_file()).where("doc_id = 4").first()
    assert first.token_ids == known.encode_ordinary("one two")


def test_long_piece_is_encoded_in_little_memory():
    tokens = [bytes((k,)) for k in range(256)] + [b"ab", b"abab", b"abababab", b"ba", b"bab"]
    coder = BpeTransducer({token: rank for rank, token in enumerate(tokens)})
    mixed = bytes(random.Random(2).choices(b"aab", k=9_000))
    assert coder.encode(mixed) == coder.merge(mixed)
    tracemalloc.start()
    assert len(coder.encode(b"ab" * 400_000)) == 100_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(5)
    docs = documents(spark, [None, "", *(prose(draw, draw.randint(1, 30)) for _ in range(900))], ("b", None, "a", "c"))
    rows = mix_sources(docs, [3, 1, 2]).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert own[0].target <= 2 * own[0].source_size
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert keep_mixed(docs, [3, 1, 2], 0.5).columns == docs.columns


def test_texts_are_picked_where_they_lie(spark):
    rows = [(i, None if i % 7 == 0 else f"w{i} " * (i % 5), ["a", "b", None][i % 3]) for i in range(6000)] + [(None, "word", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # as if the lists of ids were long
    try:
        mixed, unlike = keep_mixed(docs, [3, 1, 2], 0.5), drop_near_copies(docs)
        for kept in (mixed, unlike):
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        taken = {r.doc_id for r in mix_sources(docs, [3, 1, 2], 0.5, repeats=1).where("taken > 0").collect()} - {None}
        assert 0 < len(taken) < 4000 and sorted(r.doc_id for r in mixed.collect()) == sorted(taken)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_quality_rules_count_and_guarantee(spark, labels):
    assert at_most_by_chance(1, 3, 0.5) == pytest.approx(0.5)
    draw = random.Random(7)
    good = [prose(draw, 120) for _ in range(300)]
    texts = [t if k % 3 else t.replace(" ", "### ") for k, t in enumerate(good)]
    many = labels.unionByName(labels.selectExpr("doc_id + 300", "quality", "toxic").toDF(*labels.columns)).unionByName(
        labels.selectExpr("doc_id + 600", "quality", "toxic").toDF(*labels.columns))
    docs = documents(spark, texts * 3)
    kept = {r.doc_id for r in judge_quality(docs, many).where("kept").collect()}
    assert kept == {k for k in range(900) if k % 3}
    assert drop_poor(docs, many).columns == docs.columns
    row = judge_quality(documents(spark, ["a b c\na b c\n| # x"]), labels).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 9, 2, 1, 6)


def test_models_part_held_out_documents(spark, labels):
    draw = random.Random(11)
    texts = []
    for k in range(300):
        words = prose(draw, 80).split()
        words[draw.randrange(80)] = "zzbadword" if k % 5 == 0 else "fine"  # stands for an insult
        texts.append((" " if k % 3 else "$$ ").join(words))
    docs = documents(spark, texts)
    scored = score_quality(docs, labels).where("held_out").collect()
    assert len(scored) > 40 and all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in grade_toxicity(docs, labels).collect())


def test_secrets_by_pattern_and_by_model(spark):
    # Made-up credentials.
    hexes = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(60)]
    texts = [f'we set token = "{h}" on day {k} for a{k}@example.com' for k, h in enumerate(hexes)]
    row = find_secrets(documents(spark, texts)).where("doc_id = 0").first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:7:56,hex:16:56"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    found = find_spans("we keep xYz81_kQpL20vBnM4433aaTr here, see a12345@example.com", SpanFinder(fit_field(texts)))
    assert [s[2] for s in found] == ["model"]
    assert find_spans("secret=token:abcdefgh", SpanFinder(fit_field([]))) == []


def test_secrets_without_digits_are_found_by_model():
    # Made-up passwords.
    draw = random.Random(13)
    texts = [f"{prose(draw, 9)} password: {''.join(prose(draw, 3).title().split())} {prose(draw, 9)}" for _ in range(200)]
    text = "the password is CorrectHorseBattery for now"
    assert find_spans(text, SpanFinder(fit_field(texts))) == [(16, 35, "model")]


def test_urls_follow_rules_then_trees(spark):
    urls = ["http://A.example.com/en/1", "http://www.example.com/en/2", "http://x.net/es/", "http://x.net/es",
            "ftp://b.com?q=://net/fr/", "no scheme", None, "http://examplecom/en/", "http://com"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), URL_RULES).collect()}
    assert [got[k].rule for k in range(len(urls))] == [
        "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None, None]
    assert (got[0].host, got[0].path, got[5].host, got[4].path) == ("a.example.com", "/en/1", "", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_url_copies_take_one_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr("bazaarflow.llm.url_filter.FITTED_URLS", 40)
    urls = [f"http://a{k}.{'com/x' if k % 2 else 'net/es/x'}" for k in range(12)] * 50 + ["http://b.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert judge_urls(pages, URL_RULES).where("rule is null").first().block_chance > 0


def test_every_url_ending_has_figures(spark):
    labelled = spark.range(1_200).selectExpr("concat('e', id) as suffix", "1.0D as blocked")
    assert suffix_figures(labelled).count() == 1_200


def test_main_text_leaves_the_frame_out(spark):
    page = ("<title>t</title><nav><a href=/>Home</a></nav><header>Site</header><div class='cookie notice'>We use cookies</div>"
            "<article><h1>Head &amp; line</h1><p>First,\n long <b>text</b>, with commas.<p>Second<br>one.<script>x('</p>')</script>"
            "</article><div id=comments><p>Nice, very, very, nice, post, indeed, yes, more.</p></div><footer>&copy;</footer>")
    assert main_text(page) == "Head & line\nFirst, long text, with commas.\nSecond one."
    rows = extract_pages(spark.createDataFrame([(1, "u", None), (2, None, page)], "page_id int, url string, html string"))
    assert [(r.page_id, r.n_chars) for r in rows.collect()] == [(1, 0), (2, len(main_text(page)))]


PROSE = "<p>One sentence, with commas, in a paragraph of some length.</p>" * 3


@pytest.mark.parametrize("before,after", [
    ("<div class='layout has-sidebar'><div>", "</div><div class=sidebar>Side</div></div>"),
    ("<article><section class=related-work>", "</section></article>"),
    ("<form action=/><div id=content>", "<input name=q><button>Send</button></div></form><footer>end</footer>"),
    ("<div><p class=\"a\"\">", "</div>"), ("<div><p title=Tom's>", "</div>"),
    ("<div class=menu><div class=text>", "</div></div><div class='ad'>Buy, buy, buy</div>"),
])
def test_main_text_keeps_articles_in_common_frames(before, after):
    assert main_text(before + PROSE + after) == "\n".join(["One sentence, with commas, in a paragraph of some length."] * 3)


def test_main_text_keeps_headlines_and_takes_deep_pages():
    page = "<article><header class=entry-header><h1>Headline</h1></header>" + PROSE + "<div class=comments>Nice, very.</div></article>"
    assert main_text(page).split("\n")[0] == "Headline" and "Nice" not in main_text(page)
    for name in ("div", "blockquote", "b"):
        begin = time.perf_counter()
        assert main_text(f"<{name}>x" * 64_000).count("x") == 64_000
        assert time.perf_counter() - begin < 10


def test_odd_and_empty_tables(spark, labels):
    for docs in (documents(spark, ODD), spark.createDataFrame([], DOCS)):
        count = docs.count()
        for result in (
            near_groups(docs), exact_groups(docs), mix_sources(docs, [1]), judge_quality(docs, labels),
            score_quality(docs, labels), grade_toxicity(docs, labels), find_secrets(docs), token_digests(docs, rank_file()),
        ):
            assert result.count() == count
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), URL_RULES).count() == 0
