"""URL rules, and boosted trees that judge the URLs no rule speaks of.

A rule names a host and may name the start of a path. The URLs that rules
decide are the labelled ones: gradient-boosted trees learn from them how
blocked URLs look (length, depth, digits, entropy, parameters and how often
their host's last label is blocked) and give the verdict on all others.
Everything runs as DataFrame operations and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.handover import Handover
from .sampling import lowest_hashes

# Different labelled URLs the trees are fitted on.
FITTED_URLS = 20_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FEATURES = ["length", "path_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters", "marks",
             "suffix_blocked", "suffix_seen"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty
    for a null URL or one without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path})


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits ``host`` and ``path``,
    null if none does. Rules are ``(verdict, "host/path")``."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = on_host & F.col("path").startswith(slash + path)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text).cast("double")

    def part(letter: Column) -> Column:
        share = (size - F.length(F.replace(text, letter, F.lit("")))) / size
        return -share * F.log2(share)

    letters = F.array_distinct(F.split(text, ""))
    return F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total + part(c))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with host and path) and what the letters of each URL show."""
    url = F.coalesce(F.col("url"), F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(digits, F.length(url)), F.lit(0.0)).cast("double"),
        "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "marks": F.regexp_count(url, F.lit("[-_%@]")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def suffix_figures(labelled: DataFrame) -> DataFrame:
    """How often each host ending is blocked and seen among labelled URLs."""
    return labelled.groupBy("suffix").agg(
        ((F.sum("blocked") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"),
        F.log1p(F.count(F.lit(1))).alias("suffix_seen"),
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """A row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``block_chance`` of the
    trees (null where a rule decides).

    With fewer than two kinds of labelled URLs there is nothing to learn, and
    URLs without a rule are allowed. Repeated pages are judged alike; columns
    other than ``page_id`` and ``url`` are ignored.
    """
    work = Handover(pages.sparkSession, "url-filter")
    ruled = with_host_and_path(pages.select("page_id", "url")).withColumn("found", matching_rule(rules))
    urls = work.save(lexical_features(ruled).withColumn("blocked", (F.col("found.verdict") == "block").cast("double")))
    labelled = urls.where(F.col("blocked").isNotNull())

    suffixes = work.save(suffix_figures(labelled))

    def assembled(some: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            some.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        )

    full = assembled(urls)
    decided = F.col("found.verdict")
    # Copies of a URL take one place in the sample.
    chosen = lowest_hashes(labelled.select("url", "blocked").distinct(), FITTED_URLS, "url")
    sample = work.save(assembled(lexical_features(with_host_and_path(chosen))).select("features", "blocked"))
    if sample.select("blocked").distinct().count() < 2:
        judged = full.withColumn("block_chance", F.lit(0.0))
    else:
        trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, seed=17, cacheNodeIds=False)
        judged = trees.fit(sample).transform(full).withColumn(
            "block_chance", vector_to_array("probability")[1]
        )
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(decided, F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(decided.isNull(), F.col("block_chance")).alias("block_chance"),
    )
