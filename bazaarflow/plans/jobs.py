"""Runnable jobs over a folder of raw shop exports.

Each job takes a session and the folder holding the raw export tables
(``<name>.parquet``), does its work on Spark, writes what it owns into the
layers under the session's warehouse, and returns its result as a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, constraints, graph, merge, models, quality, reports, star
from ..operators.conform import rejected_rows
from ..sinks.lakehouse import Lakehouse, default_lakehouse
from ..session import pin_utc
from . import gold, landing_jobs, merges, silver
from .retail import BY_NAME, RAW_KEYS, RAW_TABLES

FACT_INPUTS = ("orders", "order_items", "products", "customers", "payments", "addresses")


def _lakehouse(spark: SparkSession, lh: Lakehouse | None) -> Lakehouse:
    return lh or default_lakehouse(spark)


def _raw(spark: SparkSession, source_dir: str, with_order: bool = False) -> dict[str, DataFrame]:
    pin_utc(spark)
    return silver.raw_tables(spark, source_dir, with_order)


# --- typed layer ----------------------------------------------------------


def _silver_job(name: str):
    entity = BY_NAME[name]

    def job(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
        raw = _raw(spark, source_dir)
        customers = raw["customers"] if entity.name == "orders" else None
        return silver.load_silver(spark, _lakehouse(spark, lh), entity, raw[entity.raw_name], customers)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Profile, type, quarantine and load the typed ``{name}`` table."
    return job


silver_customers = _silver_job("customers")
silver_suppliers = _silver_job("suppliers")
silver_shipping_tier = _silver_job("shipping_tier")
silver_orders = _silver_job("orders")
silver_products = _silver_job("products")
silver_payment_methods = _silver_job("payment_methods")
silver_order_items = _silver_job("order_items")
silver_payments = _silver_job("payments")
silver_returns = _silver_job("returns")
silver_addresses = _silver_job("addresses")


# --- reporting layer ------------------------------------------------------


def fact_sales(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Replace ``fact_sales`` with the join of the accepted typed rows."""
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    return gold.write_fact_sales(spark, _lakehouse(spark, lh), typed)


def fact_sales_partitioned(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """The sales fact stored apart by order month."""
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    return gold.write_monthly_fact(spark, _lakehouse(spark, lh), typed)


def customer_dimension(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    typed = silver.accepted_from_exports(spark, source_dir, ("customers",))
    return gold.write_customer_dimension(spark, _lakehouse(spark, lh), typed["customers"])


def order_dimension(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    typed = silver.accepted_from_exports(spark, source_dir, ("orders",))
    return gold.write_order_dimension(spark, _lakehouse(spark, lh), typed["orders"])


def payments_dimension(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    typed = silver.accepted_from_exports(spark, source_dir, ("payments",))
    return gold.write_payments_dimension(spark, _lakehouse(spark, lh), typed["payments"])


def addresses_dimension(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    typed = silver.accepted_from_exports(spark, source_dir, ("addresses",))
    return gold.write_addresses_dimension(spark, _lakehouse(spark, lh), typed["addresses"])


def total_sales_by_city(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Build the fact and the addresses dimension, then publish the city view."""
    lh = _lakehouse(spark, lh)
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    gold.write_fact_sales(spark, lh, typed)
    gold.write_addresses_dimension(spark, lh, typed["addresses"])
    return gold.publish_total_sales_by_city(spark, lh)


def sales_by_payment_method(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Build the fact and the payments dimension, then publish the method view."""
    lh = _lakehouse(spark, lh)
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    gold.write_fact_sales(spark, lh, typed)
    gold.write_payments_dimension(spark, lh, typed["payments"])
    return gold.publish_sales_by_payment_method(spark, lh)


def sales_by_payment_method_name(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Build the fact and the payments dimension, load the payment methods,
    then publish the method view with names."""
    lh = _lakehouse(spark, lh)
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    gold.write_fact_sales(spark, lh, typed)
    gold.write_payments_dimension(spark, lh, typed["payments"])
    silver_payment_methods(spark, source_dir, lh)
    return gold.publish_sales_by_payment_method_name(spark, lh)


# --- profiling and validation --------------------------------------------


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_counts(_raw(spark, source_dir))


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rows(_raw(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, source_dir), RAW_KEYS)


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_count(_raw(spark, source_dir), RAW_KEYS)


def summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.summary_stats(_raw(spark, source_dir))


def orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.orphan_rows(raw["shop_orders"], raw["customers"], "CustomerID")


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.not_null_violations(silver.typed_all(_raw(spark, source_dir)), BY_NAME)


def max_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.max_length_violations(silver.typed_all(_raw(spark, source_dir)), BY_NAME)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.primary_key_violations(silver.accepted_all(_raw(spark, source_dir)), BY_NAME)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.foreign_key_violations(silver.accepted_all(_raw(spark, source_dir)), BY_NAME)


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input, accepted and quarantined rows of every typed table."""
    return constraints.load_summary(silver.typed_all(_raw(spark, source_dir)), BY_NAME)


def quarantine_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that a load quarantines, with the rule and the raw value to fix."""
    raw = _raw(spark, source_dir)
    rejected = {name: rejected_rows(raw[e.raw_name], e) for name, e in BY_NAME.items()}
    return constraints.quarantine_by_rule(rejected, BY_NAME)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return constraints.quality_report(silver.typed_all(raw), silver.accepted_all(raw), BY_NAME)




# --- item-level reports ---------------------------------------------------

ITEM_INPUTS = ("order_items", "orders", "products")


def _items_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, ITEM_INPUTS, with_order=True)
    return reports.item_revenue_detail(t["order_items"], t["orders"], t["products"])


def item_level_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted order item once, with its order's customer, date and
    channel and the amount at the product's latest discounted price."""
    return _items_detail(spark, source_dir).select(*reports.ITEM_REVENUE_COLUMNS)


def monthly_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_by_channel(_items_detail(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_category(_items_detail(spark, source_dir))


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    returns = silver.accepted_from_exports(spark, source_dir, ("returns",))["returns"]
    return reports.return_rate_by_category(_items_detail(spark, source_dir), returns)


def customer_rfm_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return reports.customer_rfm_summary(orders, _items_detail(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, ("orders", "payments", "returns"))
    return reports.order_summary(t["orders"], _items_detail(spark, source_dir), t["payments"], t["returns"])


def return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    returns = silver.accepted_from_exports(spark, source_dir, ("returns",))["returns"]
    return reports.return_reasons(returns, _items_detail(spark, source_dir))


def revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    addresses = silver.accepted_from_exports(spark, source_dir, ("addresses",))["addresses"]
    return reports.revenue_by_state_month(_items_detail(spark, source_dir), addresses)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_items_detail(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_items_detail(spark, source_dir))


def frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_product_pairs(_items_detail(spark, source_dir))


# --- order, payment and catalog reports -----------------------------------


def delivery_performance_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, ("orders", "shipping_tier"))
    return reports.delivery_performance_by_tier(t["orders"], t["shipping_tier"])


def supplier_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    suppliers = silver.accepted_from_exports(spark, source_dir, ("suppliers",), with_order=True)["suppliers"]
    return reports.supplier_delivery_summary(orders, suppliers)


def discount_usage_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, ("payments", "payment_methods"))
    return reports.discount_usage_by_method(t["payments"], t["payment_methods"])


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return reports.monthly_cohort_retention(orders)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return approx.approx_distinct_customers_by_month(orders)


def orders_without_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, ("orders", "payments"))
    return reports.orders_without_payment(t["orders"], t["payments"])


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return reports.customer_order_gaps(orders)


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return reports.open_orders_by_day(orders)


def _latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = silver.accepted_from_exports(spark, source_dir, ("customers",), with_order=True)["customers"]
    return merge.latest_per_key(customers, "CustomerID")


def _latest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    products = silver.accepted_from_exports(spark, source_dir, ("products",), with_order=True)["products"]
    return merge.latest_per_key(products, "Product_ID")


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return reports.customers_without_orders(_latest_customers(spark, source_dir), orders)


def catalog_summary_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.catalog_summary_by_category(_latest_products(spark, source_dir))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = silver.accepted_from_exports(spark, source_dir, ("customers",))["customers"]
    return graph.customer_identity_groups(spark, customers)


# --- reports over the sales fact ------------------------------------------


def sales_by_state_city_rollup(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Fact sales by state and city with state subtotals and a grand total,
    over the written fact and addresses dimension."""
    lh = _lakehouse(spark, lh)
    typed = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    fact = gold.write_fact_sales(spark, lh, typed)
    dim = gold.write_addresses_dimension(spark, lh, typed["addresses"])
    return star.sales_by_state_city_rollup(fact, dim)


def fact_fanout_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    t = silver.accepted_from_exports(spark, source_dir, FACT_INPUTS)
    return reports.fact_fanout_by_order(
        t["orders"], t["order_items"], t["products"], t["customers"], t["payments"], t["addresses"]
    )


# --- merges ----------------------------------------------------------------


def customers_latest_upsert(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Recreate the typed customers table empty, then upsert the accepted
    rows by CustomerID so it holds each customer's latest export."""
    lh = _lakehouse(spark, lh)
    customers = silver.accepted_from_exports(spark, source_dir, ("customers",), with_order=True)["customers"]
    return merges.upsert_into(spark, lh, BY_NAME["customers"], customers, fresh=True)


def products_latest_upsert(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Recreate the typed products table empty, then upsert the accepted
    rows by Product_ID so re-listed products keep their latest listing."""
    lh = _lakehouse(spark, lh)
    products = silver.accepted_from_exports(spark, source_dir, ("products",), with_order=True)["products"]
    return merges.upsert_into(spark, lh, BY_NAME["products"], products, fresh=True)


def orders_dedup_merge(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Recreate the typed orders table empty, then insert-only merge the
    accepted rows by OrderID."""
    lh = _lakehouse(spark, lh)
    orders = silver.accepted_from_exports(spark, source_dir, ("orders",))["orders"]
    return merges.insert_new_into(spark, lh, BY_NAME["orders"], orders, fresh=True)


def stable_customer_keys(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Merge the latest customer rows into ``customer_dimension`` so each
    customer keeps its surrogate key across runs."""
    lh = _lakehouse(spark, lh)
    return merges.merge_customer_dimension(spark, lh, _latest_customers(spark, source_dir))


def customer_change_history(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Write each customer's distinct exported versions, current one flagged."""
    lh = _lakehouse(spark, lh)
    customers = silver.accepted_from_exports(spark, source_dir, ("customers",), with_order=True)["customers"]
    return merges.write_history(spark, lh, customers, "CustomerID", "customer_history")


# --- staging copies --------------------------------------------------------


def stage_clean_csv(spark: SparkSession, source_dir: str, lh: Lakehouse | None = None) -> DataFrame:
    """Write every raw table as a staging CSV folder with cleaned headers and
    report how many rows survive the round trip unchanged."""
    return landing_jobs.stage_clean_csv(spark, _raw(spark, source_dir), _lakehouse(spark, lh))


# --- models ----------------------------------------------------------------


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments by k-means on recency, frequency and spend."""
    return models.customer_segments(customer_rfm_summary(spark, source_dir))


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out orders scored by a return classifier trained on earlier ones."""
    t = silver.accepted_from_exports(spark, source_dir, ("orders", "returns", "customers"))
    return models.return_risk_model(t["orders"], _items_detail(spark, source_dir), t["returns"], t["customers"])


def delivery_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out delivered orders with delivery days predicted by a regression
    trained on earlier ones."""
    t = silver.accepted_from_exports(spark, source_dir, ("orders", "suppliers", "shipping_tier", "addresses"))
    return models.delivery_delay_model(t["orders"], t["suppliers"], t["shipping_tier"], t["addresses"])


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per category for the four weeks after the data ends."""
    return models.product_demand_forecast(_items_detail(spark, source_dir))
