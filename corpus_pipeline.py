"""From raw documents to training tokens, in five stages.

Poor texts go, then exact copies, then near copies; the rest is mixed to the
weights of its sources and encoded. Each stage takes ``(spark, docs, sf_dir)``
and returns the documents it keeps, which are written as Parquet and read back
as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm.byte_bpe import encode_documents
from bazaarflow.llm.exact_dedup import drop_copies
from bazaarflow.llm.jaccard_join import drop_near_copies
from bazaarflow.llm.quality_rules import drop_poor
from bazaarflow.llm.queries import SOURCE_WEIGHTS, rank_file
from bazaarflow.llm.source_mix import keep_mixed
from bazaarflow.sinks.handover import Handover

# Share of all words that the mix takes, each document at most once.
MIX_SHARE = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; ``labels`` set the cutoffs."""
    return drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what brings the sources close to their target weights."""
    return keep_mixed(docs, SOURCE_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    work = Handover(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
        work.drop_all_but_last()
    return docs
