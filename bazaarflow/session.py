"""Spark session settings the pipeline relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime settings that suit the pipeline at any scale: adaptive execution
# re-plans joins and partition counts from real shuffle sizes, splits skewed
# join partitions, and broadcasts a join side only once its measured size is
# known to be small.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


# Streaming state (such as the de-duplication of order items) lives in RocksDB
# on local disk with changelog checkpoints, so it can outgrow executor memory.
# A restarted query keeps the provider recorded in its checkpoint.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "bazaarflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution, UTC time and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(ADAPTIVE_SETTINGS)
    settings.update(STREAMING_SETTINGS)
    settings["spark.sql.session.timeZone"] = "UTC"
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """The exports carry wall-clock times that mean UTC; read them that way."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints live here, never on a machine-local
    disk. The folder must be configured; tests set their own.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return found.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where the pipeline keeps its layers."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
