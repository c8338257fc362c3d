"""Landing files: discovery, raw loads, malformed records and CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from bazaarflow.operators import quality


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_copies_are_compared_without_shuffling_rows(spark):
    rows = [(i, f"text {i}") for i in range(50)] + [(1, None), (1, None), (None, "1")]
    table = spark.createDataFrame(rows, "id int, note string")
    copied = [(None if i is None else str(i), t or "") for i, t in reversed(rows)]
    same = spark.createDataFrame(copied, "id string, note string")
    assert quality.compare_copy(table, same) == (53, 53, 0)
    # One of two equal rows is missing, and one row has its values in each other's columns.
    copied.remove(("1", ""))
    copied[copied.index(("7", "text 7"))] = ("text 7", "7")
    assert quality.compare_copy(table, spark.createDataFrame(copied, same.schema)) == (53, 52, 2)
    plan = quality._part_digests(table, same)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(id" not in plan
