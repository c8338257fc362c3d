"""Numbering in time against a plain window, with a hot key and odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarflow.operators.sequence import number_in_time


def test_matches_plain_window_with_hot_key_ties_and_bucket_edges(spark):
    base = dt.datetime(2023, 1, 1)
    rows = []
    # A hot key spread over many hours, with exact ties and rows on bucket edges.
    for i in range(300):
        rows.append(("hot", f"o{i:04d}", base + dt.timedelta(minutes=7 * (i // 2)), i % 3))
    rows += [("cold", "c1", base, 1), ("cold", "c2", base + dt.timedelta(hours=30), 0),
             ("one", "x", None, 1), ("one", "y", base, 2)]
    df = spark.createDataFrame(rows, "k string, id string, ts timestamp, v int")
    got = number_in_time(df, "k", "ts", "id", running=("v",))
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), "id")
    want = df.select(
        "*",
        F.row_number().over(w).alias("position"),
        F.lag("ts").over(w).alias("previous_ts"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("prior_v"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
