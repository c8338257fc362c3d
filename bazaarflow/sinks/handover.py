"""Intermediate tables handed from one job to the next.

A plan that is read several times, or that grows with every pass of a loop,
is cut by writing it as Parquet under the cluster's shared checkpoint folder
and reading it back. The files survive lost executors, and Spark plans the
next job with their real size instead of an estimate that grows each pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


class Handover:
    """Intermediate tables of one operation, removable by the one who wrote them."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._written: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return a scan of the files."""
        path = f"{self.folder}/{len(self._written)}"
        df.write.parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but_last(self) -> None:
        """Remove the tables written here before the latest one."""
        jvm = self.spark._jvm
        for path in self._written[:-1]:
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._written[:-1] = [""] * (len(self._written) - 1)
