"""The corpus jobs over a folder of tables stored as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .byte_bpe import token_digests
from .exact_dedup import exact_groups
from .fill_middle import arrangement_digests, fill_in_middle
from .jaccard_join import near_groups
from .main_text import extract_pages
from .quality_model import score_quality
from .quality_rules import judge_quality
from .secret_spans import find_secrets
from .source_divergence import audit_sources
from .source_mix import mix_sources
from .toxicity import grade_toxicity
from .url_filter import judge_urls
from .word_bpe import word_token_digests

#: Host and path rules for page URLs; the longest that fits decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: Weights of the sources in the order of their names, repeated.
SOURCE_WEIGHTS = [3, 1, 2]


def rank_file(folder: str | None = None) -> str:
    """The multilingual byte-level BPE ranks in ``folder`` (default: the
    folder that ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary of lower-case words with word ends in ``folder`` (default:
    the folder that ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(_table(spark, folder, "documents"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of toxic text in every document."""
    return grade_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_groups(_table(spark, folder, "documents"), words=3, percent=90)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and the text decoded from them, as hashes."""
    return token_digests(_table(spark, folder, "documents"), rank_file())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document."""
    return mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, budget_share=1.5, repeats=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which of each stays."""
    return exact_groups(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(_table(spark, folder, "pages"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of every document's fill-in-middle example, with hashes of
    the example and of the text restored from it."""
    return arrangement_digests(fill_in_middle(_table(spark, folder, "documents")))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every two sources of a language, and each source's own terms."""
    return audit_sources(_table(spark, folder, "documents"))


def word_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every document, and the text decoded from them, as hashes."""
    return word_token_digests(_table(spark, folder, "documents"), word_vocabulary())
