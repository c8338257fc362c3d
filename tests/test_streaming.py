"""Streams resume from their checkpoints without losing or repeating rows."""

from __future__ import annotations

import os
import shutil
import tempfile
from bazaarflow.streaming import ingest

ORDER_COLUMNS = (
    "OrderID string, CustomerID string, OrderDate string, ShippingDate string, "
    "ExpectedDeliveryDate string, ActualDeliveryDate string, ShippingTierID string, "
    "SupplierID string, OrderChannel string"
)


def order(oid, date, customer="C1"):
    return (oid, customer, date, None, None, None, "T1", "S1", "Online")


def write_parquet(spark, rows, schema, folder, name):
    work = tempfile.mkdtemp()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(work)
    part = [f for f in os.listdir(work) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(work, part), os.path.join(folder, name))


PAYMENT_COLUMNS = (
    "PaymentID string, OrderID string, PaymentDate string, GiftCardUsage string, GiftCardAmount double, "
    "CouponUsage string, CouponAmount double, PaymentMethodID string"
)


def test_landing_stream_resumes_without_reloading(spark, lakehouse):
    folder = tempfile.mkdtemp()
    checkpoint = tempfile.mkdtemp()
    with open(os.path.join(folder, "t-00.csv"), "w") as f:
        f.write('Tier ID,Name\nT1," Std "\n')
    ingest.start_landing_stream(spark, lakehouse, "tiers", folder, checkpoint).awaitTermination()
    with open(os.path.join(folder, "t-01.csv"), "w") as f:
        f.write('Days,Name,Tier ID\n3,"Two\nlines",T2\n')
    ingest.start_landing_stream(spark, lakehouse, "tiers", folder, checkpoint).awaitTermination()
    ingest.start_landing_stream(spark, lakehouse, "tiers", folder, checkpoint).awaitTermination()
    rows = sorted(tuple(r) for r in ingest.raw_stream_table(spark, lakehouse, "tiers").select("Tier_ID", "Name", "Days").collect())
    assert rows == [("T1", "Std", None), ("T2", "Two\nlines", "3")]
