"""Figures kept per delivery equal a recount of everything delivered so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import constraints, quality
from bazaarflow.operators.running_quality import export_profile, key_rules, profile_history, rule_places
from bazaarflow.plans import delivery_quality, silver
from bazaarflow.plans.retail import BY_NAME

from .compare import assert_same_rows
from .conftest import data_dir

STATS = ["table_name", "column_name", "mean", "stddev", "min_text", "max_text", "min_number", "max_number"]


def third(df, k):
    """Every third row, by a hash of the row's id."""
    return df.where(F.pmod(F.xxhash64(df.columns[0]), F.lit(3)) == k)


def added(so_far, part):
    return part if so_far is None else {n: so_far[n].unionAll(part[n]) for n in part}


@pytest.fixture(scope="module")
def raw(spark):
    """Small exports with nulls, repeated rows and repeated keys."""
    return silver.raw_tables(spark, data_dir("odd"))


def broken_rules(tables):
    """Violations by table and column, counted over whole tables."""
    keys = constraints.primary_key_violations(tables, BY_NAME).collect()
    references = constraints.foreign_key_violations(tables, BY_NAME).collect()
    found = {("primary_key", r.table_name, r.key_column): r.repeated_keys for r in keys}
    return found | {("foreign_key", r.child_table, r.child_column): r.violations for r in references}


def test_only_rules_of_one_parent_need_places_of_their_own():
    rules = key_rules(BY_NAME)
    places = rule_places(rules)
    assert len({(r.parent, places[r.name]) for r in rules}) == len(rules)
    assert max(places.values()) < max(sum(o.parent == r.parent for o in rules) for r in rules) < len(rules)


def test_integrity_equals_a_recount(spark, lakehouse, raw):
    accepted = silver.accepted_all(raw)
    so_far, wanted = None, []
    for k in (2, 0, 1):
        part = {n: third(df, k) for n, df in accepted.items()}
        assert delivery_quality.check_delivery(spark, lakehouse, f"part {k}", part)
        so_far = added(so_far, part)
        wanted.append(broken_rules(so_far))
    assert not delivery_quality.check_delivery(spark, lakehouse, "part 0", accepted)
    history = delivery_quality.integrity_by_delivery(spark, lakehouse).collect()
    for number, want in enumerate(wanted, start=1):
        got = {(r.rule, r.table_name, r.column_name): r.violations for r in history if r.delivery == number}
        assert got == want
    assert all(r.resolved == 0 for r in history if r.delivery == 1 or r.rule == "primary_key")


def test_orphans_find_their_parent_late(spark, lakehouse):
    # Made-up ids: three items wait for order O1, one for O2, one has no order id.
    items = spark.createDataFrame(
        [("I1", "O1", "P1"), ("I2", "O1", "P1"), ("I2", "O1", "P1"), ("I3", "O2", "P1"), ("I4", None, "P1")],
        "OrderItemID string, OrderID string, ProductID string",
    )
    orders = spark.createDataFrame(
        [("O1", None, None, None), ("O1", None, None, None)],
        "OrderID string, CustomerID string, SupplierID string, ShippingTierID string",
    )
    for name, part in (("items", {"order_items": items}), ("orders", {"orders": orders}), ("none", {"orders": orders.limit(0)})):
        assert delivery_quality.check_delivery(spark, lakehouse, name, part)
    rows = {
        (r.delivery, r.rule, r.table_name, r.column_name): (r.violations, r.resolved)
        for r in delivery_quality.integrity_by_delivery(spark, lakehouse).collect()
    }
    assert [rows[k, "foreign_key", "order_items", "OrderID"] for k in (1, 2, 3)] == [(4, 0), (1, 3), (1, 0)]
    assert [rows[k, "foreign_key", "order_items", "ProductID"] for k in (1, 2, 3)] == [(5, 0)] * 3
    assert [rows[k, "primary_key", "orders", "OrderID"] for k in (1, 2, 3)] == [(0, 0), (1, 0), (1, 0)]
    assert [rows[k, "primary_key", "order_items", "OrderItemID"] for k in (1, 2, 3)] == [(1, 0)] * 3


def test_profiles_equal_a_recount(spark, lakehouse, raw):
    so_far, wanted = None, {}
    for number, k in enumerate((2, 0, 1), start=1):
        part = {n: third(df, k) for n, df in raw.items()}
        assert delivery_quality.profile_delivery(spark, lakehouse, f"part {k}", part)
        so_far = added(so_far, part)
        wanted[number, "export"], wanted[number, "total"] = part, so_far
    assert not delivery_quality.profile_delivery(spark, lakehouse, "part 0", raw)
    history = delivery_quality.profiles_by_delivery(spark, lakehouse).cache()
    for (number, scope), tables in wanted.items():
        got = history.where((F.col("delivery") == number) & (F.col("scope") == scope))
        counts = got.select("table_name", "column_name", "null_count", "row_count").collect()
        assert_same_rows(counts, quality.null_counts(tables).collect(), f"counts {number} {scope}")
        want = quality.summary_stats(tables).select(STATS)
        profiled = got.join(want.select("table_name", "column_name"), ["table_name", "column_name"], "left_semi")
        assert_same_rows(profiled.select(STATS).collect(), want.collect(), f"statistics {number} {scope}")


def test_columns_come_and_go(spark):
    # Made-up exports: the second has no price but a note, the third brings nothing.
    first = spark.createDataFrame([("a", 1e9 + 1), ("b", 1e9 + 2)], "id string, price double")
    second = spark.createDataFrame([("c", "new")], "id string, note string")
    third_export = spark.createDataFrame([("d", 1e9 + 6)], "id string, price double")
    exports = [{"t": first}, {"t": second}, {"u": second}, {"t": third_export}]
    stored = None
    for number, tables in enumerate(exports, start=1):
        lines = export_profile(tables).withColumn("delivery", F.lit(number))
        stored = lines if stored is None else stored.unionByName(lines)
    rows = {(r.table_name, r.column_name, r.delivery, r.scope): r for r in profile_history(stored, 4).collect()}
    assert [(r.row_count, r.null_count) for r in (rows["t", "price", k, "total"] for k in (1, 2, 3, 4))] == [
        (2, 0), (3, 1), (3, 1), (4, 1)
    ]
    assert [rows["t", "note", k, "export"].null_count for k in (1, 2, 3, 4)] == [2, 0, 0, 1]
    assert rows["t", "price", 3, "export"].mean is None and rows["t", "price", 3, "total"].mean == 1e9 + 1.5
    assert rows["t", "price", 4, "total"].mean == 1e9 + 3
    assert rows["t", "price", 4, "total"].stddev == pytest.approx(7**0.5)
    assert rows["u", "id", 2, "total"].row_count == 0
