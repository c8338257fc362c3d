"""A customer holding a third of all orders: results stay exact and the
sales-fact join splits the hot key instead of sending it to one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaarflow.operators.reports import customer_order_gaps
from bazaarflow.operators.skew import hot_keys, salted_join, spread
from bazaarflow.operators.star import join_sales


def hot_tables(spark, n_orders=6000):
    ids = spark.range(n_orders)
    # Made-up orders for the test: every third one belongs to the guest account.
    orders = ids.select(
        F.format_string("O%06d", "id").alias("OrderID"),
        F.when(F.col("id") % 3 == 0, F.lit("GUEST")).otherwise(F.format_string("C%05d", F.col("id") % 997)).alias("CustomerID"),
        (F.lit("2023-01-01").cast("timestamp") + F.make_interval(mins=F.col("id").cast("int"))).alias("OrderDate"),
    )
    items = ids.select(
        F.format_string("I%06d", "id").alias("OrderItemID"),
        F.format_string("O%06d", "id").alias("OrderID"),
        F.format_string("P%03d", F.col("id") % 50).alias("ProductID"),
        F.lit(2).alias("Quantity"),
    )
    products = spark.range(50).select(
        F.format_string("P%03d", "id").alias("Product_ID"),
        (F.col("id") + 10).cast("int").alias("Discounted_Price"),
        (F.col("id") + 20).cast("int").alias("Actual_Price"),
    )
    customers = spark.range(997).select(F.format_string("C%05d", "id").alias("CustomerID")).unionByName(
        spark.createDataFrame([("GUEST",)], "CustomerID string")
    )
    addresses = customers.select(F.concat(F.lit("A-"), "CustomerID").alias("AddressID"), "CustomerID")
    payments = orders.select(F.concat(F.lit("Y-"), "OrderID").alias("PaymentID"), "OrderID")
    return orders, items, products, customers, payments, addresses


def test_salted_fact_join_equals_the_plain_join(spark):
    orders, items, products, customers, payments, addresses = hot_tables(spark)
    # A low threshold makes the guest account and the busiest products hot.
    salted = join_sales(orders, items, products, customers, payments, addresses, hot_rows=100)
    plain = join_sales(orders, items, products, customers, payments, addresses, hot_rows=10**9)
    got = sorted(map(tuple, salted.collect()))
    assert got == sorted(map(tuple, plain.collect()))
    assert len(got) == 6000 and sum(1 for r in got if r[1] == "GUEST") == 2000
    hot = hot_keys(orders, "CustomerID", 100).collect()
    assert [(r[0], r[1]) for r in hot] == [("GUEST", 20)]


def test_salted_join_spreads_a_hot_key_over_salts(spark):
    big = spark.range(1000).select(F.lit("k").alias("a"), "id")
    small = spark.createDataFrame([("k", 1), ("k", 2), ("z", 3)], "b string, v int")
    joined = salted_join(big, small, "a", "b", min_rows=100)
    assert joined.count() == 2000
    salts = spread(big, "a", hot_keys(big, "a", 100), "s").select("s").distinct().count()
    assert salts == 10


def test_order_gaps_exact_for_the_hot_customer(spark):
    orders = hot_tables(spark)[0]
    gaps = customer_order_gaps(orders).where(F.col("CustomerID") == "GUEST").orderBy("order_number").collect()
    assert [r.order_number for r in gaps] == list(range(1, 2001))
    assert gaps[0].days_since_previous is None
    assert all(abs(r.days_since_previous - 3 / 1440) < 1e-9 for r in gaps[1:])
