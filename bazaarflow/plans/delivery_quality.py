"""Profiles and integrity figures that grow with each delivery of exports.

A delivery is profiled alone, and its keys are checked against stored counts
per key, so neither reads the tables that came before. Each report keeps its
own list of deliveries: one that is listed isn't taken again, and one that
stopped half way is overwritten by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running_quality import (
    export_profile, integrity_change, integrity_history, key_rules, profile_history, rows_per_key,
)
from ..sinks.lakehouse import Lakehouse, append_by_name, register_table, write_part
from .retail import BY_NAME

PROFILES, KEYS, CHANGES = "export_profiles", "rows_per_key", "integrity_changes"


def _list(spark: SparkSession, lh: Lakehouse, report: str) -> DataFrame:
    if not register_table(spark, lh, lh.quality, f"{report}_deliveries"):
        return spark.createDataFrame([], "delivery string, number int")
    return spark.table(lh.name(lh.quality, f"{report}_deliveries"))


def _last(spark: SparkSession, lh: Lakehouse, report: str) -> int:
    return _list(spark, lh, report).agg(F.max("number")).first()[0] or 0


def _next(spark: SparkSession, lh: Lakehouse, report: str, delivery: str) -> int | None:
    """The number the delivery gets, or None if it is listed already."""
    known, last = _list(spark, lh, report).agg(F.count_if(F.col("delivery") == delivery), F.max("number")).first()
    return None if known else (last or 0) + 1


def _enter(spark: SparkSession, lh: Lakehouse, report: str, delivery: str, number: int) -> None:
    line = spark.createDataFrame([(delivery, number)], "delivery string, number int").coalesce(1)
    append_by_name(spark, lh, lh.quality, f"{report}_deliveries", line)


def profile_delivery(spark: SparkSession, lh: Lakehouse, delivery: str, raw: dict[str, DataFrame]) -> bool:
    """Profile the raw rows of one delivery by table name and store the result;
    False if that was done before."""
    number = _next(spark, lh, PROFILES, delivery)
    if number is None:
        return False
    write_part(spark, lh, lh.quality, PROFILES, export_profile(raw).coalesce(1), "delivery", number)
    _enter(spark, lh, PROFILES, delivery, number)
    return True


def profiles_by_delivery(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """Profile of each export and of the whole table up to it, to see drift:
    ``table_name``, ``column_name``, ``delivery`` (its number), ``scope``
    (``export`` or ``total``), ``row_count``, ``null_count`` and statistics."""
    last = _last(spark, lh, PROFILES)
    stored = spark.table(lh.name(lh.quality, PROFILES)).where(F.col("delivery") <= last)
    return profile_history(stored, last)


def check_delivery(spark: SparkSession, lh: Lakehouse, delivery: str, accepted: dict[str, DataFrame]) -> bool:
    """Check the keys that the accepted typed rows of one delivery touch; False
    if that was done before. ``accepted`` may lack tables."""
    number = _next(spark, lh, CHANGES, delivery)
    if number is None:
        return False
    rules = key_rules(BY_NAME)
    keys = write_part(spark, lh, lh.quality, KEYS, rows_per_key(accepted, rules), "delivery", number)
    change = integrity_change(keys.where(F.col("delivery") < number), keys.where(F.col("delivery") == number), rules)
    write_part(spark, lh, lh.quality, CHANGES, change, "delivery", number)
    _enter(spark, lh, CHANGES, delivery, number)
    return True


def integrity_by_delivery(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """Broken keys and references after each delivery, and how many orphans it
    gave a parent."""
    last = _last(spark, lh, CHANGES)
    return integrity_history(spark.table(lh.name(lh.quality, CHANGES)).where(F.col("delivery") <= last))
