"""Continuous raw loads: landing CSV files become raw rows as they arrive.

The stream carries file names only. Each batch is read by the headers of its
own files, as in the batch load, so a file with columns in another order or
with new columns finds its place, the latter by widening the table. The
stream's checkpoint remembers which files it has seen, and the table's ledger
keeps a batch that is replayed after a stop from loading a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.bronze import load_new_files
from ..sinks.lakehouse import Lakehouse, create_layer, register_table
from ..sources.landing import literal_path

# What Spark reports of a file; the stream never reads the content.
_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """``(path, file)`` of each ``*.csv`` file in ``folder``, as it arrives."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.csv")
        .load(literal_path(folder))
        .selectExpr("path", "_metadata.file_path AS file")
    )


def start_landing_stream(
    spark: SparkSession,
    lh: Lakehouse,
    table: str,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append every landing file of ``folder`` to ``<bronze>.<table>``.

    ``available_now`` processes the files present and stops; otherwise the
    stream keeps polling the folder. Progress lives in ``checkpoint``. The
    stream must be the only writer of its table.
    """
    create_layer(spark, lh, lh.bronze)

    def load(batch: DataFrame, _: int) -> None:
        load_new_files(batch.sparkSession, lh, table, batch)

    writer = (
        landing_file_stream(spark, folder, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raw_stream_table(spark: SparkSession, lh: Lakehouse, table: str) -> DataFrame | None:
    """The raw table a landing stream fills; None before its first file."""
    return spark.table(lh.name(lh.bronze, table)) if register_table(spark, lh, lh.bronze, table) else None
