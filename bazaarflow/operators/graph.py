"""Connected groups of ids that share an attribute (identity resolution).

Ids sharing an attribute value are linked to the smallest id holding that
value (a star per value, one edge per id), so no value ever emits all pairs
of its ids. The edges are then rewired until every group is one star around
its smallest id, alternating two steps:

- large star: each id hands its larger neighbours to its smallest neighbour;
- small star: each id hands its smaller neighbours to the smallest of them.

Both steps keep the groups and need about log2 of the longest chain passes,
so there is no limit on passes. Each pass is written to the cluster's shared
folder and read back (see ``sinks/handover.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.handover import Handover


def star_edges(links: DataFrame) -> DataFrame:
    """``(src, dst)`` between each id and the smallest id sharing an attribute
    value with it. ``links`` holds ``(node, attr)``."""
    hubs = links.groupBy("attr").agg(F.min("node").alias("hub"))
    spokes = links.join(hubs, "attr").where(F.col("node") != F.col("hub"))
    return spokes.select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (
        both.join(least, "src")
        .where((F.col("dst") > F.col("src")) & (F.col("dst") != F.col("least")))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = (
        edges.join(least, "src")
        .where(F.col("dst") != F.col("least"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    )
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def smallest_reachable(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node on an edge ``(src, dst)``: the smallest
    node reachable from it, itself included. Edges may come in any direction
    and repeatedly; null ends and loops are ignored."""
    work = Handover(spark, "groups")
    ordered = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    stars = work.save(ordered.distinct())

    def shape(df: DataFrame) -> tuple:
        # Equal counts and hash sums before and after a pass: no edge moved.
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    before, after = None, shape(stars)
    while before != after:
        stars = work.save(_small_star(_large_star(stars)))
        before, after = after, shape(stars)
        work.drop_all_but_last()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(
        stars.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    )


def connected_groups(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, group_id, group_size)`` with ``group_id`` the smallest node of
    the connected group; a node without links is its own group."""
    labels = smallest_reachable(spark, star_edges(links))
    grouped = (
        nodes.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("label", "node").alias("group_id"))
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("node", "group_id", "group_size")


def customer_identity_groups(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Customer ids linked by a shared e-mail (case-insensitive) or phone."""
    nodes = customers.select(F.col("CustomerID").alias("node")).where(F.col("node").isNotNull())
    email = customers.select(
        F.col("CustomerID").alias("node"), F.concat(F.lit("e:"), F.lower("Email")).alias("attr")
    )
    phone = customers.select(
        F.col("CustomerID").alias("node"), F.concat(F.lit("p:"), F.col("PhoneNumber").cast("string")).alias("attr")
    )
    links = email.unionByName(phone).where(F.col("node").isNotNull() & F.col("attr").isNotNull()).distinct()
    groups = connected_groups(spark, nodes, links)
    return groups.select(F.col("node").alias("CustomerID"), "group_id", "group_size")
