"""Dimensions and the sales fact: values against DuckDB, keys checked apart."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from bazaarflow.plans import duckdb_sql, jobs

from .compare import assert_same_rows
from .conftest import data_dir, duck_views

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")

DIMENSIONS = {
    "customer_dimension": (
        "customer_sk_key",
        "SELECT CustomerID AS Customer_ID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, "
        "RegistrationDate, PreferredPaymentMethodID FROM a_customers",
    ),
    "order_dimension": (
        "order_sk_key",
        "SELECT OrderID, CustomerID, CAST(OrderDate AS DATE) AS OrderDate, ShippingTierID, SupplierID, "
        "OrderChannel, ShippingDate, ExpectedDeliveryDate, ActualDeliveryDate FROM a_orders",
    ),
    "payments_dimension": (
        "payment_sk_key",
        "SELECT PaymentID, OrderID, PaymentDate, PaymentMethodID, GiftCardUsage, GiftCardAmount, "
        "CouponUsage, CouponAmount FROM a_payments",
    ),
    "addresses_dimension": (
        "addresses_sk_key",
        "SELECT AddressID, CustomerID, AddressLine1, City, State, PinCode, AddressType FROM a_addresses",
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(DIMENSIONS))
def test_dimension(spark, lakehouse, source, name):
    folder, con = source
    key, sql = DIMENSIONS[name]
    df = getattr(jobs, name)(spark, folder, lakehouse)
    assert df.columns[0] == key
    keys = [r[0] for r in df.select(key).collect()]
    assert len(keys) == len(set(keys)) and all(k and UUID.match(k) for k in keys)
    want = con.sql(duckdb_sql.SHARED_CTES + sql)
    assert df.columns[1:] == want.columns
    assert_same_rows(df.drop(key).collect(), want.fetchall(), name)


def test_fact_sales(spark, lakehouse, source):
    folder, con = source
    df = jobs.fact_sales(spark, folder, lakehouse)
    k = df.agg(F.count("fact_sales_sk_key"), F.countDistinct("fact_sales_sk_key"), F.count(F.lit(1))).first()
    assert k[0] == k[1] == k[2]
    want = con.sql(duckdb_sql.SHARED_CTES + "SELECT * FROM fact")
    assert df.columns[1:] == want.columns
    assert dict(df.dtypes)["Sales_amount"] == "bigint"
    assert_same_rows(df.drop("fact_sales_sk_key").collect(), want.fetchall(), "fact_sales")


def test_rerun_replaces_rows(spark, lakehouse, source):
    folder, _ = source
    first = jobs.customer_dimension(spark, folder, lakehouse).count()
    assert jobs.customer_dimension(spark, folder, lakehouse).count() == first
