"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hashes are counted in ranges, 2^16 of them.
_SHIFT = 48


def lowest_hashes(rows: DataFrame, most: int, *keys: str, group: Column | None = None) -> DataFrame:
    """Of each ``group`` (by default of all rows) the ``most`` rows with the
    lowest hashes of ``keys``, the same in every run.

    Where these rows lie is found from counts per range of hashes, so hardly
    any others are sorted or leave their tasks, however large the table is.
    """
    kind = F.lit(0) if group is None else group.cast("int")
    place = F.shiftright(F.xxhash64(*keys), _SHIFT)
    counts = rows.groupBy(kind.alias("kind"), place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("kind").orderBy("place")) - F.col("n")
    last = counts.select("kind", "place", before.alias("before")).where(F.col("before") < most)
    bounds = {r.kind: r.last for r in last.groupBy("kind").agg(F.max("place").alias("last")).collect()}
    parts = [
        rows.where((place <= bound) & (kind == value)).orderBy(F.xxhash64(*keys), *keys).limit(most)
        for value, bound in sorted(bounds.items())
    ]
    out = rows.limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out
