"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, repeated as often as the
mix may repeat them. A document's virtual finish time is the number of words
its source has sent once it is through, divided by the source's target. The
mix takes documents in the order of these times until the total budget is
used, so each source sends close to its target, whatever its documents' sizes.

Running sums never put a source, or the whole table, into one task: words are
summed per block of the queue first, and each block starts from the sum of the
blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.handover import Handover
from .words import word_count

# Documents in one block of a running sum.
BLOCK_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float, repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in the order of their names' code points, null last, weigh
    ``weights`` in turn. They share ``budget_share`` of all words by weight,
    but none gets more than ``repeats`` times its own; what it leaves is shared
    by the others. One row per source is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    # The sources that reach their cap first are those with the least cap per weight. The
    # level (words per weight) of the rest is what these leave of the budget by their weights.
    first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    after = first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget_share))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = capped.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(Window.partitionBy())
    )
    share = F.least(F.col("level") * F.col("weight"), F.col("cap"))  # no level: all reach their cap
    return fits.select("source", "source_size", share.alias("target"))


def _budget_cut(sent: DataFrame, budget: float, work: Handover) -> float | None:
    """The finish time at which documents taken in its order use the budget.

    ``sent`` (``finish``, ``size``) is sorted over all tasks by ranges; the sum
    up to each range is added to the running sum within it."""
    ranged = work.save(sent.repartitionByRange("finish", "size").withColumn("range", F.spark_partition_id()))
    starts = ranged.groupBy("range").agg(F.sum("size").alias("words")).select(
        "range", (F.sum("words").over(Window.orderBy("range")) - F.col("words")).alias("start")
    )
    upto = Window.partitionBy("range").orderBy("finish", "size").rowsBetween(Window.unboundedPreceding, 0)
    total = ranged.withColumn("upto", F.sum("size").over(upto)).join(starts, "range")
    return total.where(F.col("upto") + F.col("start") <= budget).agg(F.max("finish")).first()[0]


def _place(seed: int) -> Column:
    """Where a document stands in the shuffled queue of its source."""
    return F.xxhash64("doc_id", F.lit(seed))


def _mixed(
    docs: DataFrame, weights: list[float], budget_share: float, repeats: int, seed: int, work: Handover
) -> tuple[DataFrame, int]:
    """The columns of :func:`mix_sources` with ``source``, ``block`` and ``place``
    of each document, and the number of blocks."""
    sized = work.save(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = work.save(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share, repeats
    ))
    blocks = max(1, -(-sized.count() // BLOCK_ROWS))
    budget = sources.agg(F.sum("target")).first()[0] or 0.0

    shuffled = sized.withColumn("place", _place(seed)).withColumn(
        "block", F.pmod("place", F.lit(blocks))
    )
    blocks_of = shuffled.groupBy("source", "block").agg(F.sum("size").alias("words")).alias("b").join(
        sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))
    )
    starts = blocks_of.select(
        "b.source", "block", "source_size", "target",
        (F.sum("words").over(Window.partitionBy("b.source").orderBy("block")) - F.col("words")).alias("start"),
    )
    in_block = (
        Window.partitionBy("source", "block").orderBy("place", "size", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    queued = shuffled.withColumn("upto", F.sum("size").over(in_block)).alias("d").join(
        starts.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block"))
    )
    turns = [
        F.coalesce(
            F.try_divide(F.col("upto") + F.col("start") + F.col("source_size") * k, F.col("target")), F.lit(0.0)
        )
        for k in range(repeats)
    ]
    timed = work.save(queued.select(
        "doc_id", "d.source", "d.block", "place", "size", "source_size", "target", F.array(*turns).alias("finish")
    ))
    cut = _budget_cut(timed.select(F.explode("finish").alias("finish"), "size"), budget, work)
    times = F.size(F.filter("finish", lambda t: t <= F.lit(cut if cut is not None else -1.0)))
    return timed.withColumn("taken", F.col("size") * times).drop("finish"), blocks


def mix_sources(
    docs: DataFrame, weights: list[float], budget_share: float = 1.5, repeats: int = 2, seed: int = 17
) -> DataFrame:
    """A row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (both of its source) and ``taken`` (words the mix takes,
    repeats counted).

    Null and empty texts have size 0, so nothing is taken of them. A null
    source is a source of its own. Reruns give the same mix, as the queues are
    shuffled by a hash of ``doc_id``. Other columns are ignored; an empty
    table gives an empty one.
    """
    mixed, _ = _mixed(docs, weights, budget_share, repeats, seed, Handover(docs.sparkSession, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def keep_mixed(docs: DataFrame, weights: list[float], budget_share: float, seed: int = 17) -> DataFrame:
    """The documents a mix without repeats takes, with the columns of ``docs``.

    Of each queue the mix takes all up to some place, so one row per source
    tells which documents stay, and no text is shuffled."""
    work = Handover(docs.sparkSession, "kept-mix")
    mixed, blocks = _mixed(docs, weights, budget_share, 1, seed, work)
    last = work.save(
        mixed.where("taken > 0 and doc_id is not null").groupBy(F.col("source").alias("__source"))
        .agg(F.max(F.struct("block", "place")).alias("__last"))
    )
    at = F.struct(F.pmod(_place(seed), F.lit(blocks)).alias("block"), _place(seed).alias("place"))
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        docs.where(F.col("doc_id").isNotNull() & has_words)
        .join(last, (F.col("source").eqNullSafe(F.col("__source"))) & (at <= F.col("__last")), "left_semi")
    )
