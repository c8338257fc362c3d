"""Shared fixtures: one local Spark session and DuckDB views of the exports."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import duckdb
import pytest

from bazaarflow.plans.retail import RAW_TABLES
from bazaarflow.session import build_session
from bazaarflow.sinks.lakehouse import Lakehouse


def data_dir(scale: str) -> str:
    """Folder of one scale of the export tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="bazaarflow-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app_name="bazaarflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def lakehouse(scratch, request) -> Lakehouse:
    """A fresh set of layers per test, so tests never see each other's tables."""
    tag = re.sub(r"\W", "_", request.node.name)[:32] + uuid.uuid4().hex[:8]
    root = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    return Lakehouse(
        root=root,
        bronze=f"bronze_{tag}",
        silver=f"silver_{tag}",
        gold=f"gold_{tag}",
        quality=f"quality_{tag}",
    )


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
