"""Catalog tables of the three layers and the quality layer.

Tables are external Parquet tables under one root folder, one database per
layer, so a new session can find them again by location. Replacing a table
writes a new version folder and then points the table at it: results that
still read the old version stay right, and a write that stops half way leaves
the old version in place. Old versions are kept; remove them when no job reads
them any more. Writes assume a single writer per table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import warehouse_dir


VERSION = "version-"


@dataclass(frozen=True)
class Lakehouse:
    """Where the layers live and what the databases are called."""

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    quality: str = "quality"
    data_format: str = "parquet"

    def name(self, layer: str, table: str) -> str:
        return f"`{layer}`.`{table}`"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"


def default_lakehouse(spark: SparkSession) -> Lakehouse:
    """Layers under the session's warehouse folder."""
    return Lakehouse(root=f"{warehouse_dir(spark)}/bazaarflow")


def create_layer(spark: SparkSession, lh: Lakehouse, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{lh.root}/{layer}'")


def table_exists(spark: SparkSession, lh: Lakehouse, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{layer}`.`{table}`")


def refresh(spark: SparkSession, lh: Lakehouse, layer: str, table: str) -> None:
    """Drop cached file listings of a table, e.g. after a streaming batch
    (which runs in its own session) wrote to it."""
    if table_exists(spark, lh, layer, table):
        spark.catalog.refreshTable(lh.name(layer, table))


def register_table(spark: SparkSession, lh: Lakehouse, layer: str, table: str) -> bool:
    """Re-attach a table written by an earlier session; False if none exists.

    An attached table's file listing is refreshed, so rows appended from
    another session (a streaming batch) are seen.
    """
    if table_exists(spark, lh, layer, table):
        spark.catalog.refreshTable(lh.name(layer, table))
        return True
    path = latest_version(spark, lh.path(layer, table))
    try:
        spark.read.format(lh.data_format).load(path).schema
    except AnalysisException:
        return False
    create_layer(spark, lh, layer)
    _attach(spark, lh, lh.name(layer, table), path)
    return True


def _attach(spark: SparkSession, lh: Lakehouse, name: str, path: str) -> None:
    """Name the files under ``path`` as a table, with its partitions if it has any."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {lh.data_format} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest complete version folder under ``path``, or ``path`` itself
    where none is (tables that a stream appends to have no versions)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return path
    names = sorted(s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory())
    complete = [
        n for n in names
        if n.startswith(VERSION) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
    ]
    return f"{path}/{complete[-1]}" if complete else path


def replace_table(
    spark: SparkSession, lh: Lakehouse, layer: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Create the table or replace all its rows; returns a scan of the version
    written, which later replacements don't touch. Rows are stored apart by
    the values of the columns ``partition_by``."""
    create_layer(spark, lh, layer)
    name, version = lh.name(layer, table), f"{lh.path(layer, table)}/{VERSION}{time.time_ns():020d}"
    df.write.format(lh.data_format).partitionBy(*partition_by).save(version)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    _attach(spark, lh, name, version)
    return spark.table(name)


def write_part(
    spark: SparkSession, lh: Lakehouse, layer: str, table: str, df: DataFrame, column: str, number: int
) -> DataFrame:
    """Replace the rows of ``table`` whose integer ``column`` is ``number``,
    and no others, by ``df``; returns the whole table. A write that is
    repeated after a stop leaves the same rows."""
    create_layer(spark, lh, layer)
    name = lh.name(layer, table)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    if not register_table(spark, lh, layer, table):
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({types}, `{column}` int) USING {lh.data_format} "
            f"PARTITIONED BY (`{column}`) LOCATION '{lh.path(layer, table)}'"
        )
    spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{column}` = {number}) SELECT {columns} FROM {{rows}}", rows=df)
    return spark.table(name)


def create_empty_table(
    spark: SparkSession, lh: Lakehouse, layer: str, table: str, schema: T.StructType
) -> DataFrame:
    """(Re)create a table with a declared schema and no rows."""
    return replace_table(spark, lh, layer, table, spark.createDataFrame([], schema))


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def append_by_name(
    spark: SparkSession,
    lh: Lakehouse,
    layer: str,
    table: str,
    df: DataFrame,
    widen: bool = False,
) -> DataFrame:
    """Append rows matching columns by name.

    A missing table is created from the first batch. Columns the table has
    but the batch lacks are null. Columns the batch adds are an error, unless
    ``widen`` is set: then the table gains them (``ALTER TABLE ADD COLUMNS``)
    and its older rows read null there. A column whose type differs is
    always an error.
    """
    name = lh.name(layer, table)
    if not register_table(spark, lh, layer, table):
        return replace_table(spark, lh, layer, table, df)
    current = spark.table(name).schema
    known = {f.name: f.dataType for f in current.fields}
    for f in df.schema.fields:
        if (
            f.name in known
            and known[f.name].simpleString() != f.dataType.simpleString()
            and not isinstance(f.dataType, T.NullType)
        ):
            raise TypeError(
                f"column {f.name} of {layer}.{table} is {known[f.name].simpleString()}, "
                f"batch has {f.dataType.simpleString()}"
            )
    added = [f for f in df.schema.fields if f.name not in known]
    if added and not widen:
        raise ValueError(
            f"batch adds columns {[f.name for f in added]} to {layer}.{table}"
        )
    if added:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
        spark.catalog.refreshTable(name)
        current = spark.table(name).schema
    _aligned(df, current).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_view(spark: SparkSession, lh: Lakehouse, layer: str, view: str, query: str) -> DataFrame:
    """Store a replaceable query in the catalog and return ``SELECT *`` of it."""
    create_layer(spark, lh, layer)
    spark.sql(f"CREATE OR REPLACE VIEW {lh.name(layer, view)} AS {query}")
    return spark.table(lh.name(layer, view))
