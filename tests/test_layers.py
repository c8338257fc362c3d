"""Layer tables: strict and widening appends, replacement, views and scans."""

from __future__ import annotations

import pytest

from bazaarflow.operators.quality import null_count_row
from bazaarflow.sinks import lakehouse as lk
from bazaarflow.sources.tables import scan_layer


def test_strict_append_rejects_new_columns_and_widening_adds_them(spark, lakehouse):
    first = spark.createDataFrame([("T1", 40)], "ShippingTierID string, Cost_Rs int")
    lk.append_by_name(spark, lakehouse, lakehouse.silver, "tiers", first)
    wider = spark.createDataFrame([(3, "T2")], "Max_Delivery_Days int, ShippingTierID string")
    with pytest.raises(ValueError):
        lk.append_by_name(spark, lakehouse, lakehouse.silver, "tiers", wider)
    table = lk.append_by_name(spark, lakehouse, lakehouse.silver, "tiers", wider, widen=True)
    assert table.columns == ["ShippingTierID", "Cost_Rs", "Max_Delivery_Days"]
    assert sorted(map(tuple, table.collect()), key=str) == [("T1", 40, None), ("T2", None, 3)]
    bad = spark.createDataFrame([("T3", "forty")], "ShippingTierID string, Cost_Rs string")
    with pytest.raises(TypeError):
        lk.append_by_name(spark, lakehouse, lakehouse.silver, "tiers", bad)


def test_replace_and_view_and_layer_scan(spark, lakehouse):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    lk.replace_table(spark, lakehouse, lakehouse.gold, "t", df)
    lk.replace_table(spark, lakehouse, lakehouse.gold, "t", df.limit(1))
    view = lk.publish_view(
        spark, lakehouse, lakehouse.gold, "vw_t", f"SELECT COUNT(*) AS n FROM {lakehouse.name(lakehouse.gold, 't')}"
    )
    assert view.first().n == 1
    tables = scan_layer(spark, lakehouse.gold)
    assert "t" in tables and tables["t"].count() == 1


def test_table_is_found_again_from_its_location(spark, lakehouse):
    df = spark.createDataFrame([("a",)], "k string")
    lk.replace_table(spark, lakehouse, lakehouse.bronze, "again", df)
    spark.sql(f"DROP TABLE {lakehouse.name(lakehouse.bronze, 'again')}")
    assert lk.register_table(spark, lakehouse, lakehouse.bronze, "again")
    assert spark.table(lakehouse.name(lakehouse.bronze, "again")).count() == 1
    assert not lk.register_table(spark, lakehouse, lakehouse.bronze, "never_written")


def test_null_count_row_keeps_column_names_and_counts_zero_on_empty(spark):
    df = spark.createDataFrame([(None, float("nan")), ("", 1.0)], "count string, x double")
    assert null_count_row(df).first().asDict() == {"count": 1, "x": 0}
    assert null_count_row(df.limit(0)).first().asDict() == {"count": 0, "x": 0}


def test_earlier_results_survive_a_replacement(spark, lakehouse):
    first = lk.replace_table(spark, lakehouse, lakehouse.gold, "kept", spark.range(3).toDF("id"))
    second = lk.replace_table(spark, lakehouse, lakehouse.gold, "kept", first.where("id > 0"))
    assert (first.count(), second.count()) == (3, 2)


def test_half_written_version_is_ignored(spark, lakehouse):
    lk.replace_table(spark, lakehouse, lakehouse.gold, "half", spark.range(3).toDF("id"))
    path = lakehouse.path(lakehouse.gold, "half")
    spark.range(9).toDF("id").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/{lk.VERSION}{10**19}"
    )
    spark.sql(f"DROP TABLE {lakehouse.name(lakehouse.gold, 'half')}")
    assert lk.register_table(spark, lakehouse, lakehouse.gold, "half")
    assert spark.table(lakehouse.name(lakehouse.gold, "half")).count() == 3
