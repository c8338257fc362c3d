"""Star schema: the sales fact, dimensions and the two report views.

Grain of the sales fact: one row per order item x payment of its order x
address of its customer (x any repeated rows on each side). An item paid in
two instalments by a customer with two addresses yields four rows, so sums of
``Sales_amount`` over the fact are not revenue; ``item_level_revenue`` in
:mod:`bazaarflow.operators.reports` counts each item once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import add_row_key, add_uuid_key
from .skew import HOT_KEY_ROWS, hot_keys, repeat, salted_join, spread

FACT_COLUMNS = (
    "fact_sales_sk_key",
    "Payment_ID",
    "Customer_ID",
    "Product_ID",
    "Order_ID",
    "Address_ID",
    "Sales_amount",
    "Quantity_purchased",
    "Actual_price",
    "Discounted_price",
)


def line_amount(quantity, price):
    """Quantity x price as a bigint (no int overflow); null if either is null."""
    return quantity.cast("bigint") * price.cast("bigint")


def join_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    addresses: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Inner equi-joins of the six typed tables, projected to fact columns
    (without the surrogate key), followed by ``order_columns`` of the order.

    Join order is chosen so the multiplied result is never shuffled again:

    1. items x products on the product id (item-sized shuffle);
    2. orders x (customers x addresses) on the customer id (order-sized);
    3. the two results x payments on the order id, all hash-partitioned by
       (order id, salt), so the fan-out happens in the last stage and goes
       straight to the writer.

    Each join splits keys with at least ``hot_rows`` rows on its large side
    (a bestseller, a guest account, an order with huge numbers of items)
    over several tasks; see :mod:`bazaarflow.operators.skew`. Every input is
    pruned to the columns the fact needs before any shuffle.
    """
    it = items.select(
        F.col("OrderItemID").alias("i_item"),  # tells equal items apart when they are spread
        F.col("OrderID").alias("i_order"),
        F.col("ProductID").alias("i_product"),
        F.col("Quantity").alias("Quantity_purchased"),
    )
    pr = products.select(
        F.col("Product_ID"),
        F.col("Discounted_Price").alias("Discounted_price"),
        F.col("Actual_Price").alias("Actual_price"),
    )
    priced = salted_join(it, pr, "i_product", "Product_ID", min_rows=hot_rows).drop("i_product")

    cu = customers.select(F.col("CustomerID").alias("Customer_ID"))
    ad = addresses.select(F.col("CustomerID").alias("a_customer"), F.col("AddressID").alias("Address_ID"))
    cust_addr = cu.join(ad, F.col("Customer_ID") == F.col("a_customer"), "inner").drop("a_customer")
    od = orders.select(F.col("OrderID").alias("Order_ID"), F.col("CustomerID").alias("o_customer"), *order_columns)
    placed = salted_join(od, cust_addr, "o_customer", "Customer_ID", min_rows=hot_rows).drop("o_customer")

    pay = payments.select(F.col("OrderID").alias("p_order"), F.col("PaymentID").alias("Payment_ID"))
    hot_orders = hot_keys(it, "i_order", hot_rows)
    fact = (
        spread(priced, "i_order", hot_orders, "__bf_salt")
        .join(
            repeat(placed, "Order_ID", hot_orders, "__bf_salt_p"),
            (F.col("i_order") == F.col("Order_ID")) & (F.col("__bf_salt") == F.col("__bf_salt_p")),
            "inner",
        )
        .join(
            repeat(pay, "p_order", hot_orders, "__bf_salt_y"),
            (F.col("i_order") == F.col("p_order")) & (F.col("__bf_salt") == F.col("__bf_salt_y")),
            "inner",
        )
    )
    return fact.select(
        "Payment_ID",
        "Customer_ID",
        "Product_ID",
        "Order_ID",
        "Address_ID",
        line_amount(F.col("Quantity_purchased"), F.col("Discounted_price")).alias("Sales_amount"),
        "Quantity_purchased",
        "Actual_price",
        "Discounted_price",
        *order_columns,
    )


def build_fact_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """The sales fact with a unique 64-bit row key first."""
    return add_row_key(
        join_sales(orders, items, products, customers, payments, addresses), "fact_sales_sk_key"
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Typed customers plus ``customer_sk_key``; the id becomes ``Customer_ID``."""
    return add_uuid_key(customers.withColumnRenamed("CustomerID", "Customer_ID"), "customer_sk_key")


def order_dimension(orders: DataFrame) -> DataFrame:
    """Typed orders plus ``order_sk_key``, with the order date as a date.

    Declared columns first; the three delivery timestamps follow as added
    columns. ``OrderChannel`` is null when the input lacks it.
    """
    channel = F.col("OrderChannel") if "OrderChannel" in orders.columns else F.lit(None).cast("string")
    shaped = orders.select(
        "OrderID",
        "CustomerID",
        F.to_date("OrderDate").alias("OrderDate"),
        "ShippingTierID",
        "SupplierID",
        channel.alias("OrderChannel"),
        "ShippingDate",
        "ExpectedDeliveryDate",
        "ActualDeliveryDate",
    )
    return add_uuid_key(shaped, "order_sk_key")


def payments_dimension(payments: DataFrame) -> DataFrame:
    """Typed payments plus ``payment_sk_key``; declared columns first, the
    gift-card and coupon columns after them."""
    shaped = payments.select(
        "PaymentID",
        "OrderID",
        "PaymentDate",
        "PaymentMethodID",
        "GiftCardUsage",
        "GiftCardAmount",
        "CouponUsage",
        "CouponAmount",
    )
    return add_uuid_key(shaped, "payment_sk_key")


def addresses_dimension(addresses: DataFrame) -> DataFrame:
    """Typed addresses plus ``addresses_sk_key``."""
    return add_uuid_key(addresses, "addresses_sk_key")


def total_sales_by_city_sql(fact: str, addresses_dim: str) -> str:
    """Fact sales summed per address city.

    The fact is summed per address first, so only one partial row per
    address crosses the join instead of every fact row; the sum over the
    joined partial sums equals the sum over joined fact rows (repeated
    dimension rows still multiply it, and an all-null group stays null).
    """
    return f"""
SELECT a.City AS city, CAST(SUM(f.sales) AS BIGINT) AS total_sales
FROM (
  SELECT Address_ID, SUM(Sales_amount) AS sales
  FROM {fact}
  GROUP BY Address_ID
) f
JOIN {addresses_dim} a ON f.Address_ID = a.AddressID
GROUP BY a.City"""


def sales_by_payment_method_sql(fact: str, payments_dim: str) -> str:
    """Fact rows and sales per payment method id, largest total first.

    Pre-aggregated per payment before the join, as in the city view.
    """
    return f"""
SELECT p.PaymentMethodID AS payment_method,
       CAST(SUM(f.fact_rows) AS BIGINT) AS number_of_transactions,
       CAST(SUM(f.sales) AS BIGINT) AS total_sales
FROM (
  SELECT Payment_ID, COUNT(fact_sales_sk_key) AS fact_rows, SUM(Sales_amount) AS sales
  FROM {fact}
  GROUP BY Payment_ID
) f
JOIN {payments_dim} p ON f.Payment_ID = p.PaymentID
GROUP BY p.PaymentMethodID
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST"""


def sales_by_payment_method_name_sql(fact: str, payments_dim: str, methods: str) -> str:
    """The payment method report with each method's name, which joins the few
    totals. Ids without a method have no name."""
    return f"""
SELECT t.payment_method, m.method_name, t.number_of_transactions, t.total_sales
FROM ({sales_by_payment_method_sql(fact, payments_dim)}) t
LEFT JOIN (
  SELECT PaymentMethodID, MAX(MethodName) AS method_name FROM {methods} GROUP BY PaymentMethodID
) m ON t.payment_method = m.PaymentMethodID
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST"""


def sales_by_state_city_rollup(fact: DataFrame, addresses_dim: DataFrame) -> DataFrame:
    """Fact rows and sales by (state, city), per state, and overall.

    ``level`` is 0 for (state, city) rows, 1 for state subtotals and 2 for
    the grand total, so a null state or city in the data stays distinct from
    a rolled-up one.
    """
    per_address = fact.groupBy("Address_ID").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Sales_amount").alias("sales")
    )
    joined = per_address.join(
        addresses_dim.select("AddressID", "State", "City"),
        F.col("Address_ID") == F.col("AddressID"),
        "inner",
    )
    return (
        joined.rollup("State", "City")
        .agg(
            F.sum("rows").cast("bigint").alias("fact_rows"),
            F.sum("sales").cast("bigint").alias("total_sales"),
            (F.grouping("State") + F.grouping("City")).cast("int").alias("level"),
        )
        .select(
            "level",
            F.col("State").alias("state"),
            F.col("City").alias("city"),
            "fact_rows",
            "total_sales",
        )
    )
