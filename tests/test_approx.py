"""Sketch-based reports stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bazaarflow.plans import jobs

from .conftest import data_dir

FOLDER = "sf0.01"


def test_distinct_customers_within_bound(spark):
    folder = data_dir(FOLDER)
    orders = jobs.silver.accepted_from_exports(spark, folder, ("orders",))["orders"]
    exact = {
        r.month: (r.orders, r.customers)
        for r in orders.groupBy(F.trunc(F.to_date("OrderDate"), "month").alias("month"))
        .agg(F.countDistinct("OrderID").alias("orders"), F.countDistinct("CustomerID").alias("customers"))
        .collect()
    }
    got = jobs.approx_distinct_customers_by_month(spark, folder).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        n_orders, n_customers = exact[r.month]
        assert r.orders == n_orders
        assert abs(r.approx_customers - n_customers) <= max(0.05 * n_customers, 2)


def test_order_value_quantiles_within_rank_bound(spark):
    folder = data_dir(FOLDER)
    ilr = jobs.item_level_revenue(spark, folder)
    values = (
        ilr.groupBy("OrderID", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("v"))
        .where(F.col("v").isNotNull())
        .collect()
    )
    by_month = {}
    for r in values:
        by_month.setdefault(r.month, []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, folder).collect():
        vals = sorted(by_month[r.month])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.month, q, got)
            assert min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark):
    folder = data_dir(FOLDER)
    ilr = jobs.item_level_revenue(spark, folder)
    n = ilr.count()
    exact = {r.ProductID: r.c for r in ilr.groupBy("ProductID").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ProductID: r.approx_items for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n
