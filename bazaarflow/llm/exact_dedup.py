"""Exact copies, found with a Bloom filter so that unique rows never shuffle.

First pass: every text is hashed and the hash picks one of ``SLOTS`` slots of
a bit table; only slot numbers are counted, and the bits of slots that two or
more rows picked form the filter. Second pass: a row whose bit is unset has no
copy and passes straight through; only the others are grouped by their hash.
The filter has at most ``SLOTS`` / 64 words however large the corpus is, so it
may be broadcast; a fuller filter lets more rows through to the exact grouping
but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.handover import Handover

# 2^26 one-bit slots: 8 MB of bits at most, in 2^20 words.
SLOTS = 1 << 26

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_hash(text: str) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; null is empty."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())
    return F.sha2(lowered.cast("binary"), 256)


def _slot(digest: str) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(SLOTS))


def repeat_filter(hashed: DataFrame, digest: str) -> DataFrame:
    """``(word, bits)``: the slots that at least two rows of ``hashed`` share."""
    shared = hashed.groupBy(_slot(digest).alias("slot")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return shared.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )


def with_maybe_repeated(df: DataFrame, digest: str, repeats: DataFrame) -> DataFrame:
    """``df`` and the column ``maybe_repeated``; false is certain."""
    slot = _slot(digest)
    bit = F.expr("shiftrightunsigned(__bits, cast(__slot % 64 as int)) & 1")
    filter_words = repeats.select(F.col("word").alias("__word"), F.col("bits").alias("__bits"))
    return (
        df.withColumn("__slot", slot)
        .join(F.broadcast(filter_words), F.expr("__slot div 64") == F.col("__word"), "left")
        .withColumn("maybe_repeated", F.coalesce(bit == 1, F.lit(False)))
        .drop("__slot", "__word", "__bits")
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """A row per document with ``keep_id`` (largest ``doc_id`` of the equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after lower-casing A-Z; null and empty texts
    are equal. Of rows that repeat both ``doc_id`` and text, all count as kept.
    Only ``doc_id`` and ``text`` are read; an empty table gives an empty one.
    """
    work = Handover(docs.sparkSession, "exact-dedup")
    hashed = work.save(docs.select("doc_id", text_hash("text").alias("text_sha256")))
    marked = with_maybe_repeated(hashed, "text_sha256", repeat_filter(hashed, "text_sha256"))
    alone = marked.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    repeated = marked.where("maybe_repeated")
    groups = repeated.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = repeated.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of
    ``docs``. Texts without a copy are not shuffled."""
    work = Handover(docs.sparkSession, "exact-dedup")
    hashed = work.save(docs.select("doc_id", text_hash("text").alias("digest")))
    repeats = work.save(repeat_filter(hashed, "digest"))
    best = (
        with_maybe_repeated(hashed, "digest", repeats).where("maybe_repeated")
        .groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    )
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    marked = with_maybe_repeated(whole.withColumn("digest", text_hash("doc.text")), "digest", repeats)
    alone = marked.where(~F.col("maybe_repeated")).select("doc.*")
    # Joined on both columns, a large group of copies is spread over all tasks. More than one
    # row is left only where rows repeat both doc_id and text; any one of these stays.
    kept = (
        marked.where("maybe_repeated").alias("m")
        .join(best.alias("b"), (F.col("m.digest") == F.col("b.digest")) & F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc", "m.digest").dropDuplicates(["digest"]).select("doc.*")
    )
    return alone.unionByName(kept)
