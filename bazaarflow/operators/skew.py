"""Salted joins for keys that may hold a large share of all rows.

Adaptive execution splits a skewed join partition only when both join inputs
come straight from a shuffle; a join whose input is already partitioned by
the key (an earlier join or aggregate on the same key) is left as it is, and
one hot key (a shared guest account, a bestseller, a huge order) then lands
on a single task. Here the hot keys are found with a partial aggregation of
the large side, the large side's rows of a hot key are spread over several
salt values, and the small side's rows of that key are repeated once per
salt, so every salt joins exactly the rows it would have joined unsalted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key above which the key is split; each salt carries about this
# many rows. The hot-key table holds at most (rows of the large side) /
# HOT_KEY_ROWS entries, which bounds what is broadcast.
HOT_KEY_ROWS = 1_000_000

_SALTS = "__bf_salts"
_HOT = "__bf_hot_key"


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(key, salts)`` for keys with at least ``min_rows`` rows in ``df``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(_HOT))
        .agg(F.count(F.lit(1)).alias("__bf_rows"))
        .where(F.col("__bf_rows") >= min_rows)
        .select(_HOT, F.ceil(F.col("__bf_rows") / F.lit(min_rows)).cast("int").alias(_SALTS))
    )


def spread(df: DataFrame, key: str, hot: DataFrame, salt: str) -> DataFrame:
    """The large side: rows of a hot key get a salt in [0, salts).
    It is a hash of the row, so a stage that runs again deals rows out alike."""
    marked = df.join(F.broadcast(hot), F.col(key) == F.col(_HOT), "left")
    value = F.when(F.col(_SALTS).isNotNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col(_SALTS))).otherwise(F.lit(0))
    return marked.withColumn(salt, value.cast("int")).drop(_HOT, _SALTS)


def repeat(df: DataFrame, key: str, hot: DataFrame, salt: str) -> DataFrame:
    """The small side: rows of a hot key repeated once per salt."""
    marked = df.join(F.broadcast(hot), F.col(key) == F.col(_HOT), "left")
    salts = F.when(F.col(_SALTS).isNotNull(), F.sequence(F.lit(0), F.col(_SALTS) - 1)).otherwise(F.array(F.lit(0)))
    return marked.withColumn(salt, F.explode(salts)).drop(_HOT, _SALTS)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: DataFrame | None = None,
    min_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner equi-join ``large.large_key = small.small_key`` (key columns
    named differently) that splits hot keys of ``large`` over several tasks.
    ``hot`` may be given when the hot keys are known from a cheaper table."""
    hot = hot if hot is not None else hot_keys(large, large_key, min_rows)
    left = spread(large, large_key, hot, "__bf_salt_l")
    right = repeat(small, small_key, hot, "__bf_salt_r")
    cond = (F.col(large_key) == F.col(small_key)) & (F.col("__bf_salt_l") == F.col("__bf_salt_r"))
    return left.join(right, cond, "inner").drop("__bf_salt_l", "__bf_salt_r")
