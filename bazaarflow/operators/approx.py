"""Sketch-based and frequency reports for very large order volumes.

Sketches (HyperLogLog++, Greenwald-Khanna quantiles, frequent-items) are
mergeable aggregation buffers: every task builds a small sketch of its rows
and only sketches cross the shuffle, whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Heavy hitters: share of all sold items a product must reach, and the
# frequent-items sketch size (error about 3.5 / map size of all items).
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_SLACK = 0.0005
FREQUENT_ITEMS_TRACKED = 10_000


def approx_distinct_customers_by_month(orders: DataFrame) -> DataFrame:
    """Exact distinct orders and approximate distinct customers per month."""
    per_order = orders.select(
        F.trunc(F.to_date("OrderDate"), "month").alias("month"), "OrderID", "CustomerID"
    ).distinct()
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("CustomerID", DISTINCT_RSD).alias("approx_customers"),
    )


def approx_order_value_quantiles(ilr: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month."""
    values = (
        ilr.groupBy("OrderID", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = values.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "month",
        "orders",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_products(ilr: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of all sold items, with estimated counts.

    One pass computes the exact item count and a frequent-items sketch; a
    product is reported when its estimate reaches ``share - slack`` of the
    items, which keeps every true heavy hitter and no product clearly below.
    """
    k = int(2 / share) + 1
    sketch = ilr.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(ProductID, {k}, {FREQUENT_ITEMS_TRACKED})").alias("top"),
    )
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("ProductID"), F.col("t.count").cast("bigint").alias("approx_items"), "n")
        .where(F.col("approx_items") >= F.col("n") * F.lit(share - HEAVY_HITTER_SLACK))
        .select("ProductID", "approx_items")
    )


def frequent_product_pairs(ilr: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders``.

    A-priori pruning: a pair can only reach the threshold if each product
    does, so orders are first reduced to their distinct frequent products and
    only pairs among those are formed (``product_a < product_b``). An order
    with very many products is split across tasks by adaptive skew handling.
    """
    # The narrow (order, product) table is used three times (order count,
    # product frequencies, pairs): checkpoint it once to the shared folder
    # instead of recomputing the item joins behind it.
    shared_dir(ilr.sparkSession)
    baskets = ilr.select("OrderID", "ProductID").where(F.col("ProductID").isNotNull()).distinct().checkpoint()
    frequent = (
        baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    )
    kept = baskets.join(frequent.select("ProductID"), "ProductID", "left_semi")
    a = kept.select(F.col("OrderID"), F.col("ProductID").alias("product_a"))
    b = kept.select(F.col("OrderID").alias("order_b"), F.col("ProductID").alias("product_b"))
    pairs = (
        a.join(b, (F.col("OrderID") == F.col("order_b")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    total = baskets.select("OrderID").distinct().count()
    return pairs.select(
        "product_a", "product_b", "orders", (F.col("orders") / F.lit(float(max(total, 1)))).alias("support")
    )
