"""Typed (silver) layer: profile raw tables, type them, quarantine rows that
break a blocking rule, and load the declared tables.

Profiling never changes a load: its reports go to the quality layer for
people to read. Each load first recreates its table, so a rerun does not
double rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..operators.conform import Entity, accepted_rows, rejected_rows, type_rows
from ..sinks.lakehouse import (
    Lakehouse,
    append_by_name,
    create_empty_table,
    create_layer,
    replace_table,
)
from ..session import pin_utc
from ..sources.tables import ROW_ORDER, read_export_tables, without_lineage
from .retail import BY_NAME, ENTITIES, ORDERS, PRODUCTS, RAW_TABLES

# Raw tables profiled before loading, with the key whose repeats are listed.
PROFILED: dict[str, str | None] = {
    "customers": "CustomerID",
    "suppliers": "SupplierID",
    "shop_orders": "OrderID",
    "products": None,
}


def raw_tables(
    spark: SparkSession, source_dir: str, with_order: bool = False
) -> dict[str, DataFrame]:
    """The ten raw export tables of ``source_dir`` by raw name."""
    return read_export_tables(spark, source_dir, RAW_TABLES, with_order)


def typed(raw: DataFrame, entity: Entity) -> DataFrame:
    """Typed rows before any rejection, keeping the row-order lineage."""
    keep = (ROW_ORDER,) if ROW_ORDER in raw.columns else ()
    return type_rows(raw, entity, keep=keep)


def accepted(raw: DataFrame, entity: Entity) -> DataFrame:
    """Typed rows that pass the entity's blocking rules."""
    return accepted_rows(typed(raw, entity), entity)


def typed_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {e.name: typed(raw[e.raw_name], e) for e in ENTITIES if e.raw_name in raw}


def accepted_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {e.name: accepted(raw[e.raw_name], e) for e in ENTITIES if e.raw_name in raw}


def accepted_from_exports(
    spark: SparkSession, source_dir: str, names: tuple[str, ...], with_order: bool = False
) -> dict[str, DataFrame]:
    """Accepted typed rows of the named typed tables, straight from the exports."""
    pin_utc(spark)
    entities = [BY_NAME[n] for n in names]
    raw = read_export_tables(spark, source_dir, tuple(e.raw_name for e in entities), with_order)
    return {e.name: accepted(raw[e.raw_name], e) for e in entities}


def profile_raw(
    spark: SparkSession, lh: Lakehouse, raw_name: str, df: DataFrame, key: str | None
) -> list[Callable[[], object]]:
    """The profiling reports of one raw table, as independent writes to the
    quality layer (null counts and statistics share one pass)."""
    df = without_lineage(df)

    def nulls_and_stats() -> None:
        profile = quality.column_profile(raw_name, df).cache()
        try:
            replace_table(
                spark, lh, lh.quality, f"{raw_name}_null_counts",
                profile.select("table_name", "column_name", "null_count", "row_count"),
            )
            replace_table(
                spark, lh, lh.quality, f"{raw_name}_summary_stats",
                profile.where("profiled").select(
                    "table_name", "column_name", "count", "mean", "stddev",
                    "min_text", "max_text", "min_number", "max_number",
                ),
            )
        finally:
            profile.unpersist()

    writes: list[Callable[[], object]] = [
        nulls_and_stats,
        lambda: replace_table(
            spark, lh, lh.quality, f"{raw_name}_duplicate_rows", quality.duplicate_rows({raw_name: df})
        ),
    ]
    if key is not None:
        writes.append(
            lambda: replace_table(
                spark, lh, lh.quality, f"{raw_name}_duplicate_keys", quality.key_frequencies(df, key)
            )
        )
    return writes


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` of a DataFrame's schema."""
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )


def load_silver(
    spark: SparkSession,
    lh: Lakehouse,
    entity: Entity,
    raw: DataFrame,
    customers_raw: DataFrame | None = None,
    profile: bool = True,
) -> DataFrame:
    """Profile (where the shop does), type, quarantine and load one table.

    Steps: quality reports of the raw table; for orders, the raw orders whose
    customer id matches no customer; (re)create the typed table with the
    declared columns; write rejected rows with their rules to
    ``<quality>.<table>_quarantine``; append the accepted rows by column
    name, widening the table where the entity allows. Returns a scan of the
    loaded table.
    """
    pin_utc(spark)
    create_layer(spark, lh, lh.silver)
    create_layer(spark, lh, lh.quality)
    rows = without_lineage(typed(raw, entity))
    reports: list[Callable[[], object]] = []
    if profile and entity.raw_name in PROFILED:
        reports += profile_raw(spark, lh, entity.raw_name, raw, PROFILED[entity.raw_name])
        if entity is ORDERS and customers_raw is not None:
            reports.append(
                lambda: replace_table(
                    spark, lh, lh.quality, "orders_without_customer",
                    quality.orphan_rows(without_lineage(raw), customers_raw, "CustomerID"),
                )
            )
    if profile and entity is PRODUCTS:
        reports.append(
            lambda: replace_table(spark, lh, lh.quality, "products_column_types", column_types(spark, rows))
        )
    reports.append(
        lambda: replace_table(spark, lh, lh.quality, f"{entity.name}_quarantine", rejected_rows(raw, entity))
    )

    def load() -> DataFrame:
        create_empty_table(spark, lh, lh.silver, entity.name, entity.schema())
        return append_by_name(
            spark, lh, lh.silver, entity.name, accepted_rows(rows, entity), widen=entity.widen
        )

    # Reports, quarantine and the load read the raw table independently, so
    # their jobs run side by side; none of them changes what another reads.
    with ThreadPoolExecutor(max_workers=len(reports) + 1) as pool:
        pending = [pool.submit(r) for r in reports]
        loaded = pool.submit(load)
        for p in pending:
            p.result()
        return loaded.result()


def load_all_silver(
    spark: SparkSession,
    lh: Lakehouse,
    raw: dict[str, DataFrame],
    profile: bool = True,
    concurrent_loads: int = 4,
) -> dict[str, DataFrame]:
    """Load every typed table from raw tables keyed by raw name.

    The ten loads are independent, so up to ``concurrent_loads`` of them are
    submitted at once (Spark runs jobs from several threads side by side),
    which keeps the cluster busy while a small table's few tasks finish.
    """
    create_layer(spark, lh, lh.silver)
    create_layer(spark, lh, lh.quality)

    def load(entity: Entity) -> DataFrame:
        return load_silver(spark, lh, entity, raw[entity.raw_name], raw.get("customers"), profile)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_loads)) as pool:
        loaded = list(pool.map(load, ENTITIES))
    return {e.name: df for e, df in zip(ENTITIES, loaded)}


def silver_tables(spark: SparkSession, lh: Lakehouse) -> dict[str, DataFrame]:
    """Scans of the loaded typed tables by typed name."""
    return {e.name: spark.table(lh.name(lh.silver, e.name)) for e in ENTITIES}
