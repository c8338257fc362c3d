"""Merges: latest-row upserts, insert-only merges, history, stable keys."""

from __future__ import annotations

import pytest

from bazaarflow.operators import merge
from bazaarflow.plans import jobs

from .conftest import data_dir

ROWS = "CustomerID string, Email string, _row_order bigint"


def test_latest_per_key_takes_last_row(spark):
    df = spark.createDataFrame(
        [("a", "old@x", 1), ("b", "b@x", 2), ("a", "new@x", 3), ("a", "old@x", 4)], ROWS
    )
    got = sorted(tuple(r) for r in merge.latest_per_key(df, "CustomerID", "_row_order").collect())
    assert got == [("a", "old@x"), ("b", "b@x")]


def test_upsert_replaces_inserts_and_keeps(spark):
    existing = spark.createDataFrame([("a", "a0"), ("z", "z0")], "CustomerID string, Email string")
    incoming = spark.createDataFrame([("a", "a1", 1), ("b", "b1", 2)], ROWS)
    once = merge.upsert_latest(existing, incoming, "CustomerID", "_row_order")
    twice = merge.upsert_latest(once, incoming, "CustomerID", "_row_order")
    want = [("a", "a1"), ("b", "b1"), ("z", "z0")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_change_history_numbers_versions(spark):
    # Made-up customer versions for the test: v1, v2, then v1 again.
    df = spark.createDataFrame(
        [("a", "one@x", 1), ("a", "two@x", 2), ("a", "one@x", 3), ("b", None, 4), ("b", None, 5)], ROWS
    )
    got = sorted(tuple(r) for r in merge.change_history(df, "CustomerID", "_row_order").collect())
    assert got == [("a", 1, "one@x", True), ("a", 2, "two@x", False), ("b", 1, None, True)]


# Made-up changes of four orders: c is cancelled, and d comes back after a cancellation.
CHANGES = [
    ("a", "placed", 1, False), ("a", "delivered", 3, False), ("b", "placed", 1, False),
    ("c", "placed", 1, False), ("c", None, 4, True), ("c", "shipped", 2, None),
    ("d", None, 2, True), ("d", "placed again", 3, False), (None, "no id", 1, False),
]


def test_stable_customer_keys_survive_a_second_run(spark, lakehouse):
    folder = data_dir("sf0.01")
    first = {r.Customer_ID: r.customer_sk_key for r in jobs.stable_customer_keys(spark, folder, lakehouse).collect()}
    second = {r.Customer_ID: r.customer_sk_key for r in jobs.stable_customer_keys(spark, folder, lakehouse).collect()}
    assert first == second
    assert len(set(first.values())) == len(first)
    assert all(len(k) == 36 and k == k.lower() for k in first.values())
