"""Profiling of raw tables: nulls, repeated rows and keys, summary statistics,
and orphan rows.

Each report over several tables is the union of one aggregate per table, so
a table is scanned once per report however many columns it has, and every
aggregate is partial (combined map-side before the shuffle), which keeps hot
values from landing on a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import is_lineage
from ..functions.text import parse_finite_number

# Internal aggregate names; a data column of the same name cannot collide.
_ROWS = "__bf_rows"
_COUNT = "__bf_count"
_SIDE = "__bf_side"

# Parts in which a table and its copy are compared; a few numbers per part and task are shuffled.
COMPARED_PARTS = 4096


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not is_lineage(c)]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_count, row_count)`` for every column.

    Empty or blank text and floating NaN are not null; an empty table gives
    zeros, not nulls.
    """
    frames = []
    for name, df in tables.items():
        cols = _data_columns(df)
        agg = df.agg(
            F.count(F.lit(1)).alias(_ROWS),
            *[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
        frames.append(
            agg.select(F.lit(name).alias("table_name"), F.inline(rows), F.col(_ROWS).alias("row_count"))
        )
    return _union(frames)


def null_count_row(df: DataFrame) -> DataFrame:
    """One row, one column per input column: its null count."""
    return df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in _data_columns(df)])


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, repeated_rows, surplus_rows)``.

    ``repeated_rows`` counts distinct rows occurring more than once (three
    equal rows add 1); ``surplus_rows`` counts copies beyond the first (three
    equal rows add 2). Nulls compare equal.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*[_q(c) for c in _data_columns(df)]).agg(F.count(F.lit(1)).alias(_COUNT))
        frames.append(
            groups.agg(
                F.count_if(F.col(_COUNT) > 1).alias("repeated_rows"),
                F.coalesce(F.sum(F.col(_COUNT) - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
            ).select(F.lit(name).alias("table_name"), "repeated_rows", "surplus_rows")
        )
    return _union(frames)


def key_frequencies(df: DataFrame, key: str) -> DataFrame:
    """``(key_value, occurrences)`` for key values on more than one row; a
    repeated null key is listed with a null value."""
    return (
        df.groupBy(_q(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``(table_name, key_value, occurrences)`` over every keyed table."""
    return _union(
        [
            key_frequencies(df, keys[name]).select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("string"),
                "occurrences",
            )
            for name, df in tables.items()
            if name in keys
        ]
    )


def duplicate_key_count(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """``(table_name, key_column, repeated_keys)``, zero rows included."""
    return _union(
        [
            key_frequencies(df, keys[name])
            .agg(F.count(F.lit(1)).alias("repeated_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("key_column"), "repeated_keys")
            for name, df in tables.items()
            if name in keys
        ]
    )


def _is_profiled(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.StringType, T.NumericType))


def summary_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every text or
    numeric column.

    Text columns get a mean and deviation over the values that read as
    finite numbers (sign, point and exponent allowed; grouped digits and
    currency signs not) and text min and max by code-point order; numeric
    columns get numeric min and max. One pass per table.
    """
    frames = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if not is_lineage(f.name) and _is_profiled(f.dataType)]
        aggs = []
        rows = []
        for i, f in enumerate(fields):
            c = _q(f.name)
            is_text = isinstance(f.dataType, T.StringType)
            value = parse_finite_number(c) if is_text else c.cast("double")
            if is_text:
                value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
            aggs += [
                F.count(c).alias(f"c{i}"),
                F.avg(value).alias(f"m{i}"),
                F.stddev_samp(value).alias(f"s{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
            ]
            lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
            text_null = F.lit(None).cast("string")
            num_null = F.lit(None).cast("double")
            rows.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("stddev"),
                    (lo if is_text else text_null).alias("min_text"),
                    (hi if is_text else text_null).alias("max_text"),
                    (num_null if is_text else lo.cast("double")).alias("min_number"),
                    (num_null if is_text else hi.cast("double")).alias("max_number"),
                )
            )
        if not fields:
            continue
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return _union(frames)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Null counts and summary statistics of every column in one pass.

    One row per column: ``table_name, column_name, null_count, row_count``
    (as :func:`null_counts`) and ``profiled, count, numbers, mean, stddev, min_text,
    max_text, min_number, max_number`` (as :func:`summary_stats`, which
    covers the rows with ``profiled`` true; ``numbers`` counts the values
    behind the mean).
    """
    aggs = [F.count(F.lit(1)).alias(_ROWS)]
    rows = []
    text_null, num_null = F.lit(None).cast("string"), F.lit(None).cast("double")
    for i, f in enumerate(df.schema.fields):
        if is_lineage(f.name):
            continue
        c = _q(f.name)
        profiled = _is_profiled(f.dataType)
        is_text = isinstance(f.dataType, T.StringType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if profiled:
            value = parse_finite_number(c) if is_text else c.cast("double")
            if is_text:
                value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
            aggs += [
                F.count(c).alias(f"c{i}"),
                F.count(value).alias(f"v{i}"),
                F.avg(value).alias(f"m{i}"),
                F.stddev_samp(value).alias(f"s{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
            ]
            lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
            stats = [
                F.col(f"c{i}").alias("count"),
                F.col(f"v{i}").alias("numbers"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                (lo if is_text else text_null).alias("min_text"),
                (hi if is_text else text_null).alias("max_text"),
                (num_null if is_text else lo.cast("double")).alias("min_number"),
                (num_null if is_text else hi.cast("double")).alias("max_number"),
            ]
        else:
            stats = [
                F.lit(None).cast("bigint").alias("count"),
                F.lit(None).cast("bigint").alias("numbers"),
                num_null.alias("mean"),
                num_null.alias("stddev"),
                text_null.alias("min_text"),
                text_null.alias("max_text"),
                num_null.alias("min_number"),
                num_null.alias("max_number"),
            ]
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.lit(profiled).alias("profiled"),
                *stats,
            )
        )
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"), F.col(_ROWS).alias("row_count"), F.inline(F.array(*rows))
    )


def _part_digests(table: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows of both sides per part, and whether the part ``differs``. Sums of
    two 64-bit hashes per row tell that, so no row has to be shuffled."""
    sides = table.select(F.lit(1).alias(_SIDE), "*").unionByName(copy.select(F.lit(-1).alias(_SIDE), "*"))
    values = [_q(c) for c in table.columns]
    hashed = sides.select(_SIDE, F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))
    halves = [half for h in ("a", "b") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum(F.col(_SIDE) * half) for half in halves]  # halves, as sums of whole hashes would overflow
    return hashed.groupBy(F.pmod("a", F.lit(COMPARED_PARTS)).alias("part")).agg(
        F.count_if(F.col(_SIDE) == 1).alias("rows"), F.count_if(F.col(_SIDE) == -1).alias("copied"),
        reduce(lambda x, y: x | y, [s != 0 for s in sums]).alias("differs"),
    )


def compare_copy(table: DataFrame, copy: DataFrame) -> tuple[int, int, int]:
    """Rows of ``table``, rows of ``copy``, and how many rows of ``table`` do not
    occur in ``copy`` with the same multiplicity.

    All values compare as text, and null equals an empty string. The rows are
    dealt into ``COMPARED_PARTS`` parts by a hash; only parts whose digests
    differ are compared row by row.
    """
    table, copy = (
        df.select(*[F.coalesce(_q(c).cast("string"), F.lit("")).alias(c) for c in table.columns]) for df in (table, copy)
    )
    rows, copied, parts = _part_digests(table, copy).agg(
        F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("copied"), F.lit(0)), F.collect_list(F.when(F.col("differs"), F.col("part")))
    ).first()
    if not parts:
        return rows, copied, 0
    part = F.pmod(F.xxhash64(F.lit(1), *[_q(c) for c in table.columns]), F.lit(COMPARED_PARTS))
    return rows, copied, table.where(part.isin(parts)).exceptAll(copy.where(part.isin(parts))).count()


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals no parent key; null keys count as orphans.

    Rows without a key skip the join. The parent side is only its key column,
    repeated keys included: with both sides fresh from a shuffle, adaptive
    execution can split a key that holds a large share of the child rows.
    """
    parent_key = parent_key or child_key
    keys = parent.select(_q(parent_key).alias("__bf_parent_key")).where(F.col("__bf_parent_key").isNotNull())
    keyed = child.where(_q(child_key).isNotNull())
    unknown = keyed.join(keys, _q(child_key) == F.col("__bf_parent_key"), "left_anti")
    return unknown.unionAll(child.where(_q(child_key).isNull()))
