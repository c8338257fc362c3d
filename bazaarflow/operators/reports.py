"""Business reports over the typed tables.

Most reports start from :func:`item_level_revenue`, which counts every order
item once (the sales fact multiplies items by payments and addresses).
Aggregations are written so partial aggregation happens before every
shuffle, which keeps hot keys (a bestseller, a guest account) from piling
onto one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .merge import latest_per_key
from .sequence import number_in_time
from .skew import HOT_KEY_ROWS, hot_keys, salted_join
from .star import join_sales, line_amount

ITEM_REVENUE_COLUMNS = (
    "OrderItemID",
    "OrderID",
    "CustomerID",
    "ProductID",
    "order_date",
    "OrderChannel",
    "Quantity",
    "unit_price",
    "amount",
)


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One row of each value of ``key``. Rows are dealt out by the key first:
    de-duplicating a whole block of a well compressed file would sort tens of
    millions of rows in one task."""
    return df.repartition(key).dropDuplicates([key])


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per OrderID (repeated export rows are identical copies)."""
    return one_row_per(orders, "OrderID")


def _channel(orders: DataFrame):
    return F.col("OrderChannel") if "OrderChannel" in orders.columns else F.lit(None).cast("string")


def item_revenue_detail(
    items: DataFrame, orders: DataFrame, products: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Item-level revenue with the deciding product's category and name.

    ``products`` must carry the row-order lineage: when a product id has
    several rows, the last one decides price, category and name.
    """
    it = one_row_per(items.select("OrderItemID", "OrderID", "ProductID", "Quantity"), "OrderItemID")
    od = distinct_orders(orders).select(
        "OrderID",
        "CustomerID",
        F.to_date("OrderDate").alias("order_date"),
        _channel(orders).alias("OrderChannel"),
    )
    pr = latest_per_key(
        products.select("Product_ID", "Discounted_Price", "Product_Category", "Product_Name", "_row_order"),
        "Product_ID",
    ).select(
        F.col("Product_ID"),
        F.col("Discounted_Price").alias("unit_price"),
        F.col("Product_Category").alias("category"),
        F.col("Product_Name").alias("product_name"),
    )
    # Both joins split hot keys (an order with a huge number of items, a
    # bestseller) over several tasks. The hot keys are counted on the item
    # rows themselves (copies included, an upper bound), never on a join.
    base = items.select("OrderID", "ProductID")
    hot_orders = hot_keys(base, "OrderID", hot_rows)
    hot_products = hot_keys(base, "ProductID", hot_rows)
    dated = salted_join(it, od.withColumnRenamed("OrderID", "o_order"), "OrderID", "o_order", hot=hot_orders)
    joined = salted_join(dated, pr, "ProductID", "Product_ID", hot=hot_products)
    return joined.select(
        *ITEM_REVENUE_COLUMNS[:-1],
        line_amount(F.col("Quantity"), F.col("unit_price")).alias("amount"),
        "category",
        "product_name",
    )


def item_level_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct order item of an accepted order and product:
    the order's customer, date and channel, the product's price and
    ``amount = Quantity x unit_price`` (bigint)."""
    return item_revenue_detail(items, orders, products).select(*ITEM_REVENUE_COLUMNS)


def monthly_sales_by_channel(ilr: DataFrame) -> DataFrame:
    """Orders, items, units and revenue per month and order channel.

    Aggregated per order first (an order has one month and channel), then
    per month and channel, so the distinct order count needs no extra
    shuffle of item rows.
    """
    per_order = ilr.groupBy(
        F.trunc("order_date", "month").alias("month"),
        F.col("OrderChannel").alias("channel"),
        "OrderID",
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("Quantity").alias("units"),
        F.sum("amount").alias("revenue"),
    )
    return per_order.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def top_products_by_category(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per category.

    Ranked by revenue descending (nulls last), ties by product id. The
    ``rank <= k`` filter lets Spark apply a per-task group limit before the
    shuffle, so each category moves at most ``k`` rows per task.
    """
    # Summed by name first: choosing a name among the items would sort them all.
    per_name = detail.groupBy("category", "ProductID", "product_name").agg(
        F.sum("Quantity").alias("units"), F.sum("amount").alias("revenue")
    )
    per_product = per_name.groupBy("category", "ProductID").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("ProductID").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "ProductID", "product_name", "units", "revenue"
    )


def _delivery_measures():
    both = F.col("ActualDeliveryDate").isNotNull() & F.col("ExpectedDeliveryDate").isNotNull()
    late = both & (F.col("ActualDeliveryDate") > F.col("ExpectedDeliveryDate"))
    return both, late


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def delivery_performance_by_tier(orders: DataFrame, tiers: DataFrame) -> DataFrame:
    """Shipping and late-delivery figures per shipping tier (null is a tier).

    Orders are aggregated per tier first; the tier names join the small
    aggregate, never the order rows.
    """
    both, late = _delivery_measures()
    transit = F.when(
        F.col("ActualDeliveryDate").isNotNull() & F.col("ShippingDate").isNotNull(),
        (F.unix_micros("ActualDeliveryDate") - F.unix_micros("ShippingDate")) / F.lit(86_400_000_000.0),
    )
    per_tier = distinct_orders(orders).groupBy("ShippingTierID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("ShippingDate").alias("shipped"),
        F.count("ActualDeliveryDate").alias("delivered"),
        F.count_if(late).alias("late"),
        F.count_if(both).alias("__bf_both"),
        F.avg(transit).alias("avg_delivery_days"),
    )
    names = tiers.groupBy("ShippingTierID").agg(F.first("TierName", ignorenulls=True).alias("tier_name"))
    return per_tier.join(names, "ShippingTierID", "left").select(
        "ShippingTierID",
        "tier_name",
        "orders",
        "shipped",
        "delivered",
        "late",
        _ratio("late", "__bf_both").alias("late_rate"),
        "avg_delivery_days",
    )


def supplier_delivery_summary(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders, deliveries and late deliveries per supplier, with the name and
    city of the supplier's last exported row."""
    both, late = _delivery_measures()
    per_supplier = (
        distinct_orders(orders)
        .where(F.col("SupplierID").isNotNull())
        .groupBy("SupplierID")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("ActualDeliveryDate").alias("delivered"),
            F.count_if(late).alias("late"),
            F.count_if(both).alias("__bf_both"),
        )
    )
    names = latest_per_key(suppliers.select("SupplierID", "SupplierName", "City", "_row_order"), "SupplierID")
    return per_supplier.join(names, "SupplierID", "left").select(
        "SupplierID",
        F.col("SupplierName").alias("supplier_name"),
        F.col("City").alias("city"),
        "orders",
        "delivered",
        "late",
        _ratio("late", "__bf_both").alias("late_rate"),
    )


def return_rate_by_category(detail: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders with an item of a category that were returned."""
    pairs = detail.select("OrderID", "category").distinct()
    returned = (
        returns.where(F.col("OrderID").isNotNull())
        .select("OrderID")
        .distinct()
        .withColumn("__bf_returned", F.lit(True))
    )
    per_category = (
        pairs.join(returned, "OrderID", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("__bf_returned")).alias("returned_orders"),
        )
    )
    return per_category.select(
        "category", "orders", "returned_orders", (F.col("returned_orders") / F.col("orders")).alias("return_rate")
    )


# The day recency is measured to (the day after the exports end).
RFM_AS_OF = dt.date(2025, 1, 1)


def customer_rfm_summary(orders: DataFrame, ilr: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """First and last order, order count, revenue and recency per customer."""
    per_customer = (
        distinct_orders(orders)
        .where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.min("OrderDate").alias("first_order_at"),
            F.max("OrderDate").alias("last_order_at"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    revenue = (
        ilr.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.sum("amount").cast("bigint").alias("revenue"))
    )
    return per_customer.join(revenue, "CustomerID", "left").select(
        "CustomerID",
        "first_order_at",
        "last_order_at",
        "orders",
        "revenue",
        F.datediff(F.lit(as_of), F.to_date("last_order_at")).cast("int").alias("recency_days"),
    )


def discount_usage_by_method(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Gift card and coupon use per payment method id (null is a group)."""
    per_method = payments.groupBy(F.col("PaymentMethodID").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.lower("GiftCardUsage") == "yes").alias("gift_card_payments"),
        F.sum("GiftCardAmount").alias("gift_card_total"),
        F.count_if(F.lower("CouponUsage") == "yes").alias("coupon_payments"),
        F.sum("CouponAmount").alias("coupon_total"),
    )
    names = methods.groupBy(F.col("PaymentMethodID").alias("payment_method")).agg(
        F.first(F.trim("MethodName"), ignorenulls=True).alias("method_name")
    )
    return per_method.join(names, "payment_method", "left").select(
        "payment_method",
        "method_name",
        "payments",
        "gift_card_payments",
        "gift_card_total",
        "coupon_payments",
        "coupon_total",
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again N months later."""
    months = (
        orders.where(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
        .select("CustomerID", F.trunc(F.to_date("OrderDate"), "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "CustomerID")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders that no payment row names."""
    paid = payments.select("OrderID").where(F.col("OrderID").isNotNull()).distinct()
    return distinct_orders(orders).join(paid, "OrderID", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Current customer rows whose id no accepted order names."""
    ordered = orders.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    return customers.join(ordered, "CustomerID", "left_anti").select(
        "CustomerID", "FirstName", "LastName", "Email", "RegistrationDate"
    )


def catalog_summary_by_category(products: DataFrame) -> DataFrame:
    """Product count, ratings and average discount share per category."""
    rating, count = F.col("Product_Rating"), F.col("Number_of_product_ratings")
    weighted_ok = rating.isNotNull() & count.isNotNull() & (count > 0)
    actual, disc = F.col("Actual_Price"), F.col("Discounted_Price")
    price_ok = actual.isNotNull() & disc.isNotNull() & (actual > 0)
    agg = products.groupBy(F.col("Product_Category").alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(rating).alias("rated_products"),
        F.avg(rating).alias("avg_rating"),
        F.sum(F.when(weighted_ok, rating * count)).alias("__bf_wsum"),
        F.sum(F.when(weighted_ok, count)).alias("__bf_wn"),
        F.avg(F.when(price_ok, (actual - disc) / actual)).alias("avg_discount_share"),
    )
    return agg.select(
        "category",
        "products",
        "rated_products",
        "avg_rating",
        (F.col("__bf_wsum") / F.col("__bf_wn")).alias("weighted_rating"),
        "avg_discount_share",
    )


def fact_fanout_by_order(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """How each order's sales-fact rows arise.

    Per order with at least one item: its order rows, item rows, item rows
    weighted by matching product rows, customer rows, payment rows, address
    rows, and the fact rows actually produced by the fact join, which equal
    the product of the five multipliers.
    """
    order_rows = orders.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("order_rows"), F.first("CustomerID").alias("CustomerID")
    )
    product_rows = products.groupBy(F.col("Product_ID").alias("ProductID")).agg(
        F.count(F.lit(1)).alias("__bf_products")
    )
    item_rows = (
        items.join(product_rows, "ProductID", "left")
        .groupBy("OrderID")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.coalesce(F.sum("__bf_products"), F.lit(0)).cast("bigint").alias("matched_item_rows"),
        )
    )
    customer_rows = customers.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("customer_rows"))
    address_rows = addresses.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("address_rows"))
    payment_rows = payments.groupBy("OrderID").agg(F.count(F.lit(1)).alias("payment_rows"))
    fact_rows = (
        join_sales(orders, items, products, customers, payments, addresses)
        .groupBy(F.col("Order_ID").alias("OrderID"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        order_rows.join(item_rows, "OrderID", "inner")
        .join(customer_rows, "CustomerID", "left")
        .join(address_rows, "CustomerID", "left")
        .join(payment_rows, "OrderID", "left")
        .join(fact_rows, "OrderID", "left")
        .select(
            "OrderID",
            "order_rows",
            "item_rows",
            "matched_item_rows",
            F.coalesce("customer_rows", zero).alias("customer_rows"),
            F.coalesce("payment_rows", zero).alias("payment_rows"),
            F.coalesce("address_rows", zero).alias("address_rows"),
            F.coalesce("fact_rows", zero).alias("fact_rows"),
        )
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time, with days since the previous.

    Ties on the order time are broken by order id; a tie gives 0 days, the
    first order null. Numbering is split by hour (see
    :func:`bazaarflow.operators.sequence.number_in_time`), so a customer
    with a huge share of the orders is spread over many tasks.
    """
    od = distinct_orders(orders).where(F.col("CustomerID").isNotNull()).select("CustomerID", "OrderID", "OrderDate")
    numbered = number_in_time(od, "CustomerID", "OrderDate", "OrderID")
    return numbered.select(
        "CustomerID",
        "OrderID",
        "OrderDate",
        F.col("position").cast("int").alias("order_number"),
        ((F.unix_micros("OrderDate") - F.unix_micros("previous_ts")) / F.lit(86_400_000_000.0)).alias(
            "days_since_previous"
        ),
    )


def order_summary(orders: DataFrame, ilr: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order with its items, revenue, payments, discounts and
    whether it was returned.

    Items and payments are summed per order before they meet, so neither
    multiplies the other as in the sales fact.
    """
    sold = ilr.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("amount").cast("bigint").alias("revenue"),
    )
    paid = payments.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("GiftCardAmount").alias("gift_card_total"),
        F.sum("CouponAmount").alias("coupon_total"),
    )
    returned = returns.select("OrderID").where(F.col("OrderID").isNotNull()).distinct().withColumn("returned", F.lit(True))
    placed = distinct_orders(orders).select("OrderID", "CustomerID", "OrderDate", _channel(orders).alias("OrderChannel"))
    joined = placed.join(sold, "OrderID", "left").join(paid, "OrderID", "left").join(returned, "OrderID", "left")
    return joined.fillna({"items": 0, "payments": 0, "returned": False}).select(
        *placed.columns, "items", "units", "revenue", "payments", "gift_card_total", "coupon_total", "returned"
    )


def return_reasons(returns: DataFrame, ilr: DataFrame) -> DataFrame:
    """Returned orders and their revenue per reason, ignoring case.

    An order counts once per reason, however often it is given; a missing
    reason is a reason of its own.
    """
    given = returns.select(F.lower("Return_reason").alias("reason"), "OrderID").distinct()
    revenue = ilr.groupBy("OrderID").agg(F.sum("amount").alias("revenue"))
    return given.join(revenue, "OrderID", "left").groupBy("reason").agg(
        F.count("OrderID").alias("returned_orders"), F.sum("revenue").cast("bigint").alias("revenue")
    )


def revenue_by_state_month(ilr: DataFrame, addresses: DataFrame) -> DataFrame:
    """Items and revenue per month and state of the customer's home address.

    Of several home addresses the one with the smallest id counts, so that an
    item counts once. Items are summed per customer and month before the join:
    a customer with very many items brings one row a month.
    """
    homes = (
        addresses.where((F.lower("AddressType") == "home") & F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min_by(F.struct("State"), "AddressID").alias("home"))
    )
    monthly = ilr.groupBy("CustomerID", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").alias("revenue")
    )
    return monthly.join(homes, "CustomerID", "left").groupBy(F.col("home.State").alias("state"), "month").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("bigint").alias("revenue")
    )


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders placed, delivered and still open at the end of each day with
    either.

    An order is open from the day it is placed until it is both placed and
    delivered, so a delivery dated before its order never counts as negative.
    """
    dates = distinct_orders(orders).select(
        F.to_date("OrderDate").alias("placed"), F.to_date("ActualDeliveryDate").alias("delivered")
    )
    closed = F.when(F.col("delivered").isNotNull(), F.greatest("placed", "delivered"))
    events = dates.select(F.explode(F.array(
        *[F.struct(day.alias("day"), F.lit(kind).alias("kind")) for kind, day in
          (("placed", F.col("placed")), ("delivered", F.col("delivered")), ("closed", closed))]
    )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    daily = events.groupBy("day").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("placed", "delivered", "closed")])
    # One row per calendar day is left, which a single task can run through.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "placed", "delivered", F.sum(F.col("placed") - F.col("closed")).over(so_far).alias("open"))
