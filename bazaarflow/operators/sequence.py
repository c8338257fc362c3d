"""Numbering rows in time within a key, without sending a hot key to one task.

A plain window ``PARTITION BY key ORDER BY ts`` processes every row of a key
in one task, so one very active key (a shared guest account) becomes a
straggler. Here each key's rows are split into hourly buckets: rows are
numbered within (key, hour) by a window, and a small per-bucket table
(one row per key and hour, bounded by the time span rather than the row
count) carries each bucket's offset and the previous bucket's last time.
Joining the two gives exact numbers and previous times for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bf_bucket"


def number_within(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    previous: str | None = None,
    running: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``position`` (1, 2, ... within ``key`` by the ``order`` columns,
    ascending with nulls first), optionally
    ``previous_<column>`` (that column on the key's previous row) and, for
    each column in ``running``, ``prior_<column>`` (its sum over the key's
    earlier rows, 0 for the first).

    ``bucket`` must not decrease along ``order`` within a key (a coarse
    prefix of the ordering such as the hour of a timestamp); rows are
    numbered within (key, bucket) and bucket offsets come from a per-bucket
    table, so no task ever holds all rows of one key.
    """
    rows = df.withColumn(_BUCKET, bucket)
    local = Window.partitionBy(key, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.lag(previous).over(local).alias("__bf_local_prev")] if previous else []
    numbered = rows.select(
        "*",
        F.row_number().over(local).alias("__bf_local_n"),
        *extra,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__bf_local_{c}") for c in running],
    )
    last = [F.max_by(previous, F.struct(*order)).alias("__bf_last")] if previous else []
    per_bucket = rows.groupBy(key, _BUCKET).agg(
        F.count(F.lit(1)).alias("__bf_n"),
        *last,
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"__bf_sum_{c}") for c in running],
    )
    by_bucket = Window.partitionBy(key).orderBy(_BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key,
        _BUCKET,
        F.coalesce(F.sum("__bf_n").over(earlier), F.lit(0)).alias("__bf_offset"),
        *([F.lag("__bf_last").over(by_bucket).alias("__bf_prev_bucket_last")] if previous else []),
        *[F.coalesce(F.sum(f"__bf_sum_{c}").over(earlier), F.lit(0)).alias(f"__bf_offset_{c}") for c in running],
    )
    joined = numbered.join(offsets, [key, _BUCKET], "inner")
    prev = (
        [
            F.when(F.col("__bf_local_n") == 1, F.col("__bf_prev_bucket_last"))
            .otherwise(F.col("__bf_local_prev"))
            .alias(f"previous_{previous}")
        ]
        if previous
        else []
    )
    return joined.select(
        *df.columns,
        (F.col("__bf_offset") + F.col("__bf_local_n")).alias("position"),
        *prev,
        *[(F.col(f"__bf_offset_{c}") + F.col(f"__bf_local_{c}")).alias(f"prior_{c}") for c in running],
    )


def number_in_time(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    running: tuple[str, ...] = (),
    bucket_unit: str = "hour",
) -> DataFrame:
    """Add ``position`` (1, 2, ... within ``key`` by ``ts`` then
    ``tiebreak``), ``previous_ts`` (the time of the key's previous row, null
    for the first) and, for each column in ``running``, ``prior_<column>``:
    the sum of that column over the key's earlier rows (0 for the first).

    Rows with a null ``ts`` sort first, as in a window ordered ascending.
    """
    bucket = F.coalesce(F.date_trunc(bucket_unit, ts), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    out = number_within(df, key, [ts, tiebreak], bucket, previous=ts, running=running)
    return out.withColumnRenamed(f"previous_{ts}", "previous_ts")
