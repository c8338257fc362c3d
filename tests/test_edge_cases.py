"""Edge cases: report order, ANSI mode, empty input, odd column names, quarantine."""

from __future__ import annotations

import pytest

from bazaarflow.functions import text
from bazaarflow.operators import quality
from bazaarflow.plans import jobs, silver
from bazaarflow.plans.retail import CUSTOMERS

from .conftest import data_dir


def test_payment_method_view_rows_come_in_stated_order(spark, lakehouse):
    rows = jobs.sales_by_payment_method(spark, data_dir("odd"), lakehouse).collect()
    keys = [(r.total_sales is None, -(r.total_sales or 0), r.payment_method is None, r.payment_method or "") for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_give_null_not_errors_in_both_ansi_modes(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("₹399.50", "x1", "31-04-2023 10.00", "2023-13-01")], "p string, n string, t string, d string")
        r = df.select(
            text.parse_rupees("p").alias("p"),
            text.parse_plain_decimal("n").alias("n"),
            text.parse_whole_int("n").alias("i"),
            text.parse_shop_timestamp("t").alias("t"),
            text.parse_iso_date("d").alias("d"),
        ).first()
        assert (r.p, r.n, r.i, r.t, r.d) == (399, None, None, None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_reports_on_empty_tables_give_zeros(spark):
    empty = {"customers": silver.raw_tables(spark, data_dir("sf0.001"))["customers"].limit(0)}
    nulls = quality.null_counts(empty).collect()
    assert nulls and all(r.null_count == 0 and r.row_count == 0 for r in nulls)
    dup = quality.duplicate_rows(empty).first()
    assert (dup.repeated_rows, dup.surplus_rows) == (0, 0)
    stats = quality.summary_stats(empty).collect()
    assert all(r["count"] == 0 and r.mean is None for r in stats)


def test_a_column_named_count_does_not_confuse_duplicate_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None)], "count int, n string")
    r = quality.duplicate_rows({"t": df}).first()
    assert (r.repeated_rows, r.surplus_rows) == (2, 3)
    keys = {(x.key_value, x.occurrences) for x in quality.duplicate_keys({"t": df}, {"t": "n"}).collect()}
    assert keys == {("a", 3), (None, 2)}


def test_empty_load_creates_the_declared_table(spark, lakehouse):
    raw = silver.raw_tables(spark, data_dir("sf0.001"))["customers"].limit(0)
    table = silver.load_silver(spark, lakehouse, CUSTOMERS, raw)
    assert table.count() == 0
    assert table.columns == CUSTOMERS.column_names


def test_quarantine_names_rule_and_column(spark, lakehouse):
    # Made-up customer rows for the test: one without e-mail, one with an over-long id.
    rows = [("C1", "A", "B", "a@x", "1", "2000-01-01", "2020-01-01", "PM01"),
            ("C2", "A", "B", "  ", "1", "2000-01-01", "2020-01-01", "PM01"),
            ("C" * 51, "A", "B", "c@x", "1", "2000-01-01", "2020-01-01", "PM01")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMERS.column_names))
    table = silver.load_silver(spark, lakehouse, CUSTOMERS, raw)
    assert [r.CustomerID for r in table.collect()] == ["C1"]
    q = spark.table(lakehouse.name(lakehouse.quality, "customers_quarantine")).collect()
    assert sorted((r.rule, r.column) for r in q) == [("max_length", "CustomerID"), ("not_null", "Email")]
    assert all(r.record.startswith("{") for r in q)
