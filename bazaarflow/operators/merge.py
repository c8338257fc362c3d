"""Merges by key: latest-row upserts, insert-only merges, version history and
dimensions that keep their surrogate keys.

All of them are expressed as aggregations and joins, so a key with many rows
is reduced map-side (``max_by`` keeps one candidate per key per task) before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import ROW_ORDER
from .sequence import number_within


def latest_per_key(df: DataFrame, key: str, order: str = ROW_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (the last
    one exported). The order column is dropped."""
    cols = [c for c in df.columns if c != order]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__bf_row"))
    return latest.select(*[F.col("__bf_row").getField(c).alias(c) for c in cols])


def upsert_latest(existing: DataFrame | None, incoming: DataFrame, key: str, order: str = ROW_ORDER) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by ``key``, latest incoming row
    winning: matching keys are replaced, new keys inserted, other keys kept.
    Merging the same input twice gives the same table."""
    latest = latest_per_key(incoming, key, order)
    if existing is None:
        return latest
    keep = existing.join(latest.select(key), key, "left_anti")
    return keep.unionByName(latest.select(*existing.columns))


def new_rows_for_insert(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Rows an insert-only merge adds: one per incoming key not yet present.

    Rows sharing a key are expected to be identical copies; copies collapse
    map-side in the de-duplication. Present rows are never changed, so a
    repeated merge adds nothing.
    """
    fresh = incoming.where(F.col(key).isNotNull()).dropDuplicates([key])
    if existing is None:
        return fresh
    present = existing.select(key).where(F.col(key).isNotNull())
    return fresh.join(present, key, "left_anti")


def latest_removals(removed: DataFrame | None, changes: DataFrame, key: str, number: str) -> DataFrame:
    """``key`` and the highest ``number`` that removed it, from the removals
    known so far and those among ``changes``."""
    known = changes if removed is None else removed.unionByName(changes)
    return known.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(number).alias(number))


def apply_changes(
    existing: DataFrame | None, changes: DataFrame, removed: DataFrame, key: str, number: str
) -> DataFrame:
    """One row per key: its change with the highest ``number``, whether stored
    or new, unless the key was removed by that number or a later one.

    Changes may come in any order and more than once. Rows stored without a
    number are older than every change.
    """
    rows = changes.where(F.col(key).isNotNull())
    if existing is not None:
        rows = existing.unionByName(rows, allowMissingColumns=True)
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(number)).alias("__bf_row"))
    ended = removed.select(F.col(key), F.col(number).alias("__bf_removed"))
    kept = newest.join(ended, key, "left").where(
        F.coalesce(F.col("__bf_row")[number] > F.col("__bf_removed"), F.col("__bf_removed").isNull())
    )
    return kept.select(*[F.col("__bf_row")[c].alias(c) for c in rows.columns])


def change_history(df: DataFrame, key: str, order: str = ROW_ORDER) -> DataFrame:
    """Distinct versions of each key in export order.

    Versions are the distinct rows of a key (all columns equal, nulls equal),
    numbered 1, 2, ... by their first occurrence; ``is_current`` marks the
    version of the key's last row, so an exact repeat of an old version makes
    it current again without adding a version.
    """
    cols = [c for c in df.columns if c != order]
    versions = df.groupBy(*cols).agg(
        F.min(order).alias("__bf_first"), F.max(order).alias("__bf_last")
    )
    # Versions are numbered within buckets of a million export positions, so
    # a key with very many versions is still spread over many tasks.
    first = F.col("__bf_first")
    if isinstance(df.schema[order].dataType, T.StructType):
        bucket = F.struct(first["file"], first["block"], F.floor(first["pos"] / F.lit(1 << 20)))
    else:
        bucket = F.floor(first / F.lit(1 << 20))
    numbered = number_within(versions, key, ["__bf_first"], bucket)
    latest = versions.groupBy(key).agg(F.max("__bf_last").alias("__bf_key_last"))
    value_cols = [c for c in cols if c != key]
    return numbered.join(latest, key).select(
        key,
        F.col("position").cast("int").alias("version"),
        *value_cols,
        (F.col("__bf_last") == F.col("__bf_key_last")).alias("is_current"),
    )


def keep_surrogate_keys(
    existing: DataFrame | None, current: DataFrame, key: str, surrogate: str
) -> DataFrame:
    """Merge current rows into a dimension so existing keys keep their
    surrogate: matching keys get current values and their old surrogate, new
    keys a new UUID, and keys missing from ``current`` stay as they were."""
    cols = [surrogate] + current.columns
    if existing is None:
        return current.select(F.expr("uuid()").alias(surrogate), *current.columns)
    old = existing.select(F.col(key), F.col(surrogate).alias("__bf_old"))
    matched = current.join(old, key, "left").select(
        F.coalesce(F.col("__bf_old"), F.expr("uuid()")).alias(surrogate), *current.columns
    )
    untouched = existing.join(current.select(key), key, "left_anti").select(*cols)
    return matched.select(*cols).unionByName(untouched)
