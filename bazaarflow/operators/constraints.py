"""Declared table rules as validation jobs.

Stock Spark neither enforces ``NOT NULL`` on file tables nor checks primary
or foreign keys, so each rule becomes an aggregate that counts violations.
Not-null and length rules block the rows they count; key rules only report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .conform import Entity, rule_checks


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def blocking_rule_counts(typed: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(table_name, rule, column_name, max_length, violations)`` for every
    not-null and length rule, zero counts included; one pass per table."""
    frames = []
    for name, df in typed.items():
        checks = rule_checks(entities[name])
        if not checks:
            continue
        agg = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, _, cond) in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(col).alias("column_name"),
                    F.lit(limit).cast("int").alias("max_length"),
                    F.col(f"v{i}").alias("violations"),
                )
                for i, (rule, col, limit, _) in enumerate(checks)
            ]
        )
        frames.append(agg.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return _union(frames)


def not_null_violations(typed: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(table_name, column_name, violations)`` per required column."""
    return (
        blocking_rule_counts(typed, entities)
        .where(F.col("rule") == "not_null")
        .select("table_name", "column_name", "violations")
    )


def max_length_violations(typed: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(table_name, column_name, max_length, violations)`` per limited column."""
    return (
        blocking_rule_counts(typed, entities)
        .where(F.col("rule") == "max_length")
        .select("table_name", "column_name", "max_length", "violations")
    )


def primary_key_violations(accepted: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(table_name, key_column, repeated_keys, rows_involved)`` per keyed
    table: non-null key values on more than one row and the rows carrying
    them."""
    frames = []
    for name, df in accepted.items():
        key = entities[name].key
        if key is None:
            continue
        counts = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        frames.append(
            counts.agg(
                F.count(F.lit(1)).alias("repeated_keys"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_involved"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "repeated_keys",
                "rows_involved",
            )
        )
    return _union(frames)


def foreign_key_violations(accepted: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(child_table, child_column, parent_table, parent_column, violations)``
    per declared reference. A null child key satisfies the reference. Child
    rows are counted per key before the anti-join, so a key that many rows
    share costs no more than any other."""
    frames = []
    for name, entity in entities.items():
        if name not in accepted:
            continue
        for fk in entity.foreign_keys:
            child = accepted[name].select(F.col(fk.column).alias("k")).where(F.col("k").isNotNull())
            parent = accepted[fk.parent].select(F.col(fk.parent_column).alias("k"))
            missing = child.groupBy("k").agg(F.count(F.lit(1)).alias("n")).join(parent, "k", "left_anti")
            frames.append(
                missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                    F.lit(name).alias("child_table"),
                    F.lit(fk.column).alias("child_column"),
                    F.lit(fk.parent).alias("parent_table"),
                    F.lit(fk.parent_column).alias("parent_column"),
                    "violations",
                )
            )
    return _union(frames)


def quality_report(
    typed: dict[str, DataFrame], accepted: dict[str, DataFrame], entities: dict[str, Entity]
) -> DataFrame:
    """All four rule kinds in one report with whether each blocks writes."""
    blocking = blocking_rule_counts(typed, entities).select(
        "table_name", "rule", "column_name", "violations", F.lit(True).alias("rejects")
    )
    pk = primary_key_violations(accepted, entities).select(
        "table_name",
        F.lit("primary_key").alias("rule"),
        F.col("key_column").alias("column_name"),
        F.col("repeated_keys").alias("violations"),
        F.lit(False).alias("rejects"),
    )
    fk = foreign_key_violations(accepted, entities).select(
        F.col("child_table").alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.col("child_column").alias("column_name"),
        "violations",
        F.lit(False).alias("rejects"),
    )
    return blocking.unionByName(pk).unionByName(fk)


def load_summary(typed: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """``(table_name, input_rows, accepted_rows, rejected_rows)`` per typed
    table: what a load keeps and what it quarantines, one pass per table."""
    frames = []
    for name, df in typed.items():
        checks = rule_checks(entities[name])
        broken = F.lit(False)
        for _, _, _, cond in checks:
            broken = broken | cond
        frames.append(
            df.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(broken).alias("rejected_rows")).select(
                F.lit(name).alias("table_name"),
                "input_rows",
                (F.col("input_rows") - F.col("rejected_rows")).alias("accepted_rows"),
                "rejected_rows",
            )
        )
    return _union(frames)


def quarantine_by_rule(quarantined: dict[str, DataFrame], entities: dict[str, Entity]) -> DataFrame:
    """Every quarantined row once per rule it breaks, for the owners of its data.

    ``quarantined`` holds the quarantine records of each typed table. ``raw_key``
    is the row's value in the table's first column and ``raw_value`` that in the
    column that breaks the rule, both as exported; ``raw_record`` is the whole raw
    row as JSON. ``quarantined_rows`` counts the rows of the same table, rule and
    column.
    """
    frames = []
    for name, records in quarantined.items():
        raw = F.from_json("record", "map<string,string>")
        broken = records.select("table_name", "record", raw.alias("raw"), F.explode("violations").alias("broken"))
        parts = F.split("broken", ":", 2)
        frames.append(broken.select(
            "table_name", parts[0].alias("rule"), parts[1].alias("column_name"),
            F.col("raw")[entities[name].fields[0].name].alias("raw_key"),
            F.col("raw")[parts[1]].alias("raw_value"), F.col("record").alias("raw_record"),
        ))
    rows = _union(frames)
    group = ["table_name", "rule", "column_name"]
    # One count per declared rule, few enough to send to every task.
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return rows.join(F.broadcast(counts), group).select(*rows.columns, "quarantined_rows")
