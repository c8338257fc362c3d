"""Price periods of products, and sales counted at the price that held.

A product's listings become periods of one price each. Sales are summed per
product and day first, so a product takes at most one row a day through the
window that finds the period, however often it sells or is listed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ROW_ORDER


def price_periods(listings: DataFrame) -> DataFrame:
    """``(Product_ID, valid_from, valid_to, price)``: one row per product and
    period of equal price, each until the next begins.

    ``listings`` holds ``Product_ID``, ``Discounted_Price``, the date
    ``listed_from`` (null: from the beginning) and the row order, by which the
    last of several listings of one day counts. A null price is a price of its own.
    """
    daily = listings.groupBy("Product_ID", F.col("listed_from").alias("valid_from")).agg(
        F.max_by(F.struct(F.col("Discounted_Price").alias("price")), ROW_ORDER)["price"].alias("price")
    )
    in_time = Window.partitionBy("Product_ID").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct("price")).over(in_time)
    changed = daily.withColumn("__bf_before", before).where(
        F.col("__bf_before").isNull() | ~F.col("__bf_before.price").eqNullSafe(F.col("price"))
    )
    return changed.select("Product_ID", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "price")


def sales_by_price_period(periods: DataFrame, ilr: DataFrame) -> DataFrame:
    """Items, units and revenue of each period at its own price; periods
    without sales have 0 items. What a product sold before its first period has
    no price and no dates."""
    starts = periods.select(
        "Product_ID", F.col("valid_from").alias("day"), F.lit(0).alias("sale"),
        F.struct("valid_from", "valid_to", "price").alias("period"),
    )
    sold = ilr.groupBy(F.col("ProductID").alias("Product_ID"), F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("Quantity").cast("bigint").alias("units")
    )
    events = starts.unionByName(sold.withColumn("sale", F.lit(1)), allowMissingColumns=True)
    so_far = (
        Window.partitionBy("Product_ID").orderBy(F.col("day").asc_nulls_first(), "sale")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = events.withColumn("period", F.last("period", ignorenulls=True).over(so_far))
    totals = placed.groupBy("Product_ID", "period").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"), F.sum("units").alias("units")
    )
    return totals.select(
        "Product_ID", "period.valid_from", "period.valid_to", "period.price", "items", "units",
        (F.col("units") * F.col("period.price")).alias("revenue"),
    )
