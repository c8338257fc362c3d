"""Models judged on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from bazaarflow.plans import jobs

from .conftest import data_dir

FOLDER = "sf0.01"


def test_delivery_model_beats_the_mean_on_held_out_orders(spark):
    scored = jobs.delivery_delay_model(spark, data_dir(FOLDER))
    stats = scored.agg(
        F.avg(F.pow(F.col("delivery_days") - F.col("predicted_days"), 2)).alias("mse"),
        F.var_pop("delivery_days").alias("var"),
        F.min("OrderDate").alias("first"),
    ).first()
    assert stats.first >= dt.datetime(2024, 1, 1)
    assert stats.mse < stats.var


def test_return_model_scores_held_out_orders(spark):
    scored = jobs.return_risk_model(spark, data_dir(FOLDER))
    row = scored.agg(F.min("return_probability"), F.max("return_probability"), F.count(F.lit(1))).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0 and row[2] > 0


def counted(df, column, seen):
    """``df`` whose rows add to ``seen`` each time that ``column`` is computed."""
    return df.withColumn(column, F.udf(lambda value: (seen.add(1), value)[1], df.schema[column].dataType)(column))


def test_segments_cover_every_rfm_customer(spark):
    folder = data_dir(FOLDER)
    seg = jobs.customer_segments(spark, folder)
    rfm = jobs.customer_rfm_summary(spark, folder)
    assert seg.count() == rfm.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
