"""Scans of raw export tables and of catalog layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lineage column recording where a row sits in its source: file, block start
# and position. Ordering by it reproduces the export's row order, which
# decides ties such as "the latest export wins".
ROW_ORDER = "_row_order"


def parquet_row_order() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("bigint").alias("block"),
        F.col("_metadata.row_index").alias("pos"),
    )


def file_row_order() -> Column:
    """Row order for text formats: rows of one file block keep their order
    under ``monotonically_increasing_id`` (partition index in the upper bits)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )


def read_export_table(
    spark: SparkSession, folder: str, name: str, with_order: bool = False
) -> DataFrame:
    """One raw export table stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if with_order:
        df = df.select("*", parquet_row_order().alias(ROW_ORDER))
    return df


def read_export_tables(
    spark: SparkSession, folder: str, names: tuple[str, ...], with_order: bool = False
) -> dict[str, DataFrame]:
    return {n: read_export_table(spark, folder, n, with_order) for n in names}


def scan_layer(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every table of a catalog database (temporary views excluded)."""
    return {
        t.name: spark.table(f"`{database}`.`{t.name}`")
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    }


def is_lineage(column: str) -> bool:
    """Whether the pipeline itself added the column; data columns may start
    with ``_`` too."""
    return column in ("_source_file", ROW_ORDER)


def without_lineage(df: DataFrame) -> DataFrame:
    """Drop the pipeline's own lineage columns."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not is_lineage(c)])
