"""Each job at sf0.01 against its independent DuckDB formulation."""

from __future__ import annotations

import json
import os

import pytest

from bazaarflow.plans import duckdb_sql, jobs

from .compare import assert_same_rows
from .conftest import data_dir, duck_views

CHECKED = [
    "silver_customers",
    "silver_suppliers",
    "silver_shipping_tier",
    "silver_orders",
    "silver_products",
    "silver_payment_methods",
    "silver_order_items",
    "silver_payments",
    "silver_returns",
    "silver_addresses",
    "total_sales_by_city",
    "sales_by_payment_method",
    "sales_by_state_city_rollup",
    "null_counts",
    "duplicate_row_count",
    "duplicate_keys",
    "duplicate_key_count",
    "summary_stats",
    "orders_without_customer",
    "not_null_violations",
    "max_length_violations",
    "primary_key_violations",
    "foreign_key_violations",
    "quality_report",
    "load_summary",
    "item_level_revenue",
    "monthly_sales_by_channel",
    "top_products_by_category",
    "delivery_performance_by_tier",
    "return_rate_by_category",
    "customer_rfm_summary",
    "supplier_delivery_summary",
    "discount_usage_by_method",
    "monthly_cohort_retention",
    "fact_fanout_by_order",
    "orders_without_payment",
    "customers_without_orders",
    "customer_order_gaps",
    "catalog_summary_by_category",
    "customers_latest_upsert",
    "products_latest_upsert",
    "orders_dedup_merge",
    "customer_change_history",
    "frequent_product_pairs",
    "order_summary",
    "return_reasons",
    "revenue_by_state_month",
    "open_orders_by_day",
    "sales_by_payment_method_name",
]

WRITES_TABLES = {
    "silver_customers", "silver_suppliers", "silver_shipping_tier", "silver_orders", "silver_products",
    "silver_payment_methods", "silver_order_items", "silver_payments", "silver_returns", "silver_addresses",
    "total_sales_by_city", "sales_by_payment_method", "sales_by_state_city_rollup", "customers_latest_upsert",
    "products_latest_upsert", "orders_dedup_merge", "customer_change_history", "sales_by_payment_method_name",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_duckdb(spark, lakehouse, source, name):
    folder, con = source
    job = getattr(jobs, name)
    df = job(spark, folder, lakehouse) if name in WRITES_TABLES else job(spark, folder)
    want = con.sql(getattr(duckdb_sql, name.upper())).fetchall()
    got = df.collect()
    assert df.columns == [d for d in con.sql(getattr(duckdb_sql, name.upper())).columns]
    assert_same_rows(got, want, name)


def test_quarantine_shows_the_exported_values(spark, source):
    folder, con = source
    df = jobs.quarantine_by_rule(spark, folder)
    got = df.drop("raw_record").collect()
    assert_same_rows(got, con.sql(duckdb_sql.QUARANTINE_BY_RULE).fetchall())
    record = df.where("rule = 'not_null' and table_name = 'orders'").first()
    assert record is None or json.loads(record.raw_record)["OrderID"] == record.raw_key


def test_column_profile_agrees_with_separate_reports(spark):
    from bazaarflow.operators import quality
    from bazaarflow.plans import silver

    raw = silver.raw_tables(spark, data_dir("odd"))
    for name, df in raw.items():
        prof = quality.column_profile(name, df)
        nulls = prof.select("table_name", "column_name", "null_count", "row_count").collect()
        assert sorted(map(tuple, nulls)) == sorted(map(tuple, quality.null_counts({name: df}).collect()))
        stats = prof.where("profiled").drop("null_count", "row_count", "profiled", "numbers").collect()
        want = quality.summary_stats({name: df}).collect()
        assert_same_rows(stats, want, name)
