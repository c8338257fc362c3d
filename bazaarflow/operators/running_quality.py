"""Quality figures that are kept up to date from each delivery's own share.

What a delivery adds is small next to the tables: its rows per key and one
profile line per column. Both can be merged with what earlier deliveries left,
so that no table is read again to learn how it stands now.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .conform import Entity
from .quality import column_profile

STATISTICS = ("mean", "stddev", "min_text", "max_text", "min_number", "max_number")


# ---- keys and references


@dataclass(frozen=True)
class KeyRule:
    """A declared key, or a reference to the key ``parent`` (``table.column``)."""

    rule: str
    table: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.rule} {self.table}.{self.column}"


def key_rules(entities: dict[str, Entity]) -> list[KeyRule]:
    """Every declared primary key and foreign key."""
    found = []
    for name, entity in entities.items():
        if entity.key is not None:
            found.append(KeyRule("primary_key", name, entity.key, f"{name}.{entity.key}"))
        for fk in entity.foreign_keys:
            found.append(KeyRule("foreign_key", name, fk.column, f"{fk.parent}.{fk.parent_column}"))
    return found


def rows_per_key(accepted: dict[str, DataFrame], rules: list[KeyRule]) -> DataFrame:
    """``(parent, value, rule, rows)``: how many rows carry each non-null value
    under each rule. One pass per table, counted before the shuffle, so a value
    on very many rows costs no more than any other."""
    frames = []
    for name, df in accepted.items():
        own = [r for r in rules if r.table == name]
        if own:
            entries = F.array(*[
                F.struct(F.lit(r.parent).alias("parent"), F.col(r.column).cast("string").alias("value"), F.lit(r.name).alias("rule"))
                for r in own
            ])
            frames.append(df.select(F.inline(entries)).where("value IS NOT NULL"))
    return reduce(DataFrame.unionAll, frames).groupBy("parent", "value", "rule").agg(F.count(F.lit(1)).alias("rows"))


def rule_places(rules: list[KeyRule]) -> dict[str, int]:
    """Each rule's number among those with the same parent, from 0."""
    return {r.name: [o.name for o in rules if o.parent == r.parent].index(r.name) for r in rules}


def integrity_change(old: DataFrame, new: DataFrame, rules: list[KeyRule]) -> DataFrame:
    """``(rule, table_name, column_name, change, resolved)`` for every rule: how
    the number of violations changes by adding the counts ``new`` to ``old``
    (both from :func:`rows_per_key`), and how many child rows found their parent.

    Violations are repeated key values, and child rows without a parent. Only
    values that ``new`` holds can change anything, so only these are compared.
    """
    touched = new.select("parent", "value").distinct()
    both = old.join(touched, ["parent", "value"], "left_semi").select(
        "parent", "value", "rule", F.col("rows").alias("before"), F.lit(0).cast("long").alias("added")
    ).unionByName(new.select("parent", "value", "rule", F.lit(0).cast("long").alias("before"), F.col("rows").alias("added")))
    # A value is under few rules, those of its parent, so these share the places of a row.
    place = rule_places(rules)
    at_place = [[r.name for r in rules if place[r.name] == i] for i in range(max(place.values()) + 1)]
    per_value = both.groupBy("parent", "value").agg(*[
        F.sum(F.when(F.col("rule").isin(names), F.col(kind)).otherwise(0)).alias(f"{kind}{i}")
        for i, names in enumerate(at_place) for kind in ("before", "added")
    ])

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    sums, lines = [], []
    for i, r in enumerate(rules):
        before, added = (F.when(F.col("parent") == r.parent, F.col(f"{kind}{place[r.name]}")) for kind in ("before", "added"))
        if r.rule == "primary_key":
            broken, resolved = total(((before <= 1) & (before + added > 1)).cast("int")), total(F.lit(0))
        else:
            at = place[f"primary_key {r.parent}"]
            had, came = F.col(f"before{at}") > 0, F.col(f"added{at}") > 0
            broken, resolved = total(F.when(~had & ~came, added)), total(F.when(~had & came, before))
        sums += [broken.alias(f"broken{i}"), resolved.alias(f"resolved{i}")]
        lines.append(F.struct(
            F.lit(r.rule).alias("rule"), F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
            (F.col(f"broken{i}") - F.col(f"resolved{i}")).alias("change"), F.col(f"resolved{i}").alias("resolved"),
        ))
    return per_value.agg(*sums).select(F.inline(F.array(*lines)))


def integrity_history(changes: DataFrame) -> DataFrame:
    """``(delivery, rule, table_name, column_name, violations, resolved)`` after
    each delivery, from the changes that the deliveries brought."""
    so_far = Window.partitionBy("rule", "table_name", "column_name").orderBy("delivery")
    return changes.select(
        "delivery", "rule", "table_name", "column_name", F.sum("change").over(so_far).alias("violations"), "resolved"
    )


# ---- column profiles


def export_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One line per table and column, in a form that can be merged."""
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in tables.items()])


def profile_history(profiles: DataFrame, deliveries: int) -> DataFrame:
    """The profile of each export (``scope`` ``export``) and of the whole table
    up to it (``total``), from the stored lines of deliveries 1 to ``deliveries``.

    Means and deviations are merged by the distance of each export's mean from
    the mean before it, which stays exact for large values. A column that an
    export lacks counts as null in all its rows; a table without rows in a
    delivery has counts of 0 and no statistics there.
    """
    columns = profiles.select("table_name", "column_name").distinct()
    rows = profiles.groupBy("table_name", "delivery").agg(F.max("row_count").alias("row_count"))
    every = columns.withColumn("delivery", F.explode(F.sequence(F.lit(1), F.lit(deliveries))))
    export = (
        every.join(rows, ["table_name", "delivery"], "left")
        .join(profiles.drop("row_count"), ["table_name", "column_name", "delivery"], "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)))
        .withColumn("null_count", F.coalesce("null_count", "row_count"))
        .withColumn("numbers", F.coalesce("numbers", F.lit(0)))
    )
    order = Window.partitionBy("table_name", "column_name").orderBy("delivery")
    n, mean = F.col("numbers"), F.col("mean")
    merged = (
        export.withColumn("n_all", F.sum(n).over(order))
        .withColumn("n_before", F.col("n_all") - n)
        .withColumn("mean_all", F.when(F.col("n_before") == 0, mean).otherwise(F.sum(mean * n).over(order) / F.col("n_all")))
        .withColumn("mean_before", F.lag("mean_all").over(order))
    )
    within = F.coalesce(F.pow("stddev", F.lit(2)) * (n - 1), F.lit(0.0))
    between = F.when(
        (n > 0) & (F.col("n_before") > 0),
        F.pow(mean - F.col("mean_before"), F.lit(2)) * n * (F.col("n_before") / F.col("n_all")),
    ).otherwise(0.0)
    merged = merged.withColumn("squares", F.sum(within + between).over(order))
    total = {
        "mean": F.col("mean_all"),
        "stddev": F.when(F.col("n_before") == 0, F.col("stddev")).when(
            F.col("n_all") > 1, F.sqrt(F.col("squares") / (F.col("n_all") - 1))
        ),
        **{c: (F.min if c.startswith("min") else F.max)(c).over(order) for c in STATISTICS[2:]},
    }
    scopes = F.array(
        F.struct(F.lit("export").alias("scope"), "row_count", "null_count", *STATISTICS),
        F.struct(
            F.lit("total").alias("scope"),
            *[F.col(f"all_{c}").alias(c) for c in ("row_count", "null_count", *STATISTICS)],
        ),
    )
    return merged.select(
        "*", *[F.sum(c).over(order).alias(f"all_{c}") for c in ("row_count", "null_count")],
        *[value.alias(f"all_{c}") for c, value in total.items()],
    ).select("table_name", "column_name", "delivery", F.inline(scopes))
