"""The online shop's ten typed tables, declared once.

Column names, types, character limits, required columns, keys and references
of the typed (silver) layer. Raw exports arrive under slightly different
names: ``shop_orders`` feeds ``orders``, ``orders_items`` feeds
``order_items`` and ``order_returns`` feeds ``returns``.
"""

from __future__ import annotations

from ..functions.text import (
    parse_digits_bigint,
    parse_iso_date,
    parse_plain_decimal,
    parse_rupees,
    parse_shop_timestamp,
    parse_whole_int,
)
from ..operators.conform import Entity, Field, ForeignKey


def _text(name: str, max_length: int | None = None, required: bool = False) -> Field:
    return Field(name, "string", None, max_length, required)


def _timestamp(name: str, required: bool = False) -> Field:
    return Field(name, "timestamp", parse_shop_timestamp, required=required)


CUSTOMERS = Entity(
    name="customers",
    raw_name="customers",
    fields=(
        _text("CustomerID", 50, required=True),
        _text("FirstName", 100),
        _text("LastName", 100),
        _text("Email", 255, required=True),
        Field("PhoneNumber", "bigint", parse_digits_bigint),
        Field("DateOfBirth", "date", parse_iso_date),
        Field("RegistrationDate", "date", parse_iso_date),
        _text("PreferredPaymentMethodID", 50),
    ),
    key="CustomerID",
)

SUPPLIERS = Entity(
    name="suppliers",
    raw_name="suppliers",
    fields=(
        _text("SupplierID", 50, required=True),
        _text("SupplierName", 255),
        _text("SupplierEmail", 255),
        _text("City", 50),
    ),
    key="SupplierID",
)

SHIPPING_TIER = Entity(
    name="shipping_tier",
    raw_name="shipping_tier",
    fields=(
        _text("ShippingTierID", 50, required=True),
        _text("TierName", 255),
        Field("Cost_Rs", "int", parse_whole_int),
    ),
    key="ShippingTierID",
    extra_fields=(Field("Max_Delivery_Days", "int", parse_whole_int),),
    widen=True,
)

ORDERS = Entity(
    name="orders",
    raw_name="shop_orders",
    fields=(
        _text("OrderID", 50, required=True),
        _text("CustomerID", 50),
        _timestamp("OrderDate", required=True),
        _timestamp("ShippingDate"),
        _timestamp("ExpectedDeliveryDate"),
        _timestamp("ActualDeliveryDate"),
        _text("ShippingTierID", 50),
        _text("SupplierID", 50),
    ),
    key="OrderID",
    foreign_keys=(
        ForeignKey("CustomerID", "customers", "CustomerID"),
        ForeignKey("SupplierID", "suppliers", "SupplierID"),
        ForeignKey("ShippingTierID", "shipping_tier", "ShippingTierID"),
    ),
    extra_fields=(_text("OrderChannel"),),
    widen=True,
)

PRODUCTS = Entity(
    name="products",
    raw_name="products",
    fields=(
        _text("Product_ID", 50, required=True),
        _text("Product_Name", 255, required=True),
        _text("Product_Category", 255),
        _text("Product_Sub_Category", 100),
        Field("Product_Rating", "double", parse_plain_decimal),
        Field("Number_of_product_ratings", "double", parse_plain_decimal),
        Field("Discounted_Price", "int", parse_rupees),
        Field("Actual_Price", "int", parse_rupees),
    ),
    key="Product_ID",
    widen=True,
)

PAYMENT_METHODS = Entity(
    name="payment_methods",
    raw_name="payment_methods",
    fields=(
        _text("PaymentMethodID", 50, required=True),
        _text("MethodName", 255),
    ),
    key="PaymentMethodID",
)

ORDER_ITEMS = Entity(
    name="order_items",
    raw_name="orders_items",
    fields=(
        _text("OrderItemID", 50, required=True),
        _text("OrderID", 50),
        _text("ProductID", 50),
        Field("Quantity", "int", parse_whole_int),
    ),
    key="OrderItemID",
    foreign_keys=(
        ForeignKey("OrderID", "orders", "OrderID"),
        ForeignKey("ProductID", "products", "Product_ID"),
    ),
)

PAYMENTS = Entity(
    name="payments",
    raw_name="payments",
    fields=(
        _text("PaymentID", 50, required=True),
        _text("OrderID", 50),
        _timestamp("PaymentDate"),
        _text("GiftCardUsage", 30),
        Field("GiftCardAmount", "double", parse_plain_decimal),
        _text("CouponUsage", 30),
        Field("CouponAmount", "double", parse_plain_decimal),
        _text("PaymentMethodID", 50),
    ),
    key="PaymentID",
    foreign_keys=(ForeignKey("OrderID", "orders", "OrderID"),),
)

RETURNS = Entity(
    name="returns",
    raw_name="order_returns",
    fields=(
        _text("OrderID", 50),
        _text("Return_reason", 500),
    ),
    foreign_keys=(ForeignKey("OrderID", "orders", "OrderID"),),
)

ADDRESSES = Entity(
    name="addresses",
    raw_name="addresses",
    fields=(
        _text("AddressID", 255, required=True),
        _text("CustomerID", 255),
        _text("AddressLine1", 500),
        _text("City", 255),
        _text("State", 255),
        Field("PinCode", "float", parse_plain_decimal),
        _text("AddressType", 255),
    ),
    key="AddressID",
    foreign_keys=(ForeignKey("CustomerID", "customers", "CustomerID"),),
    widen=True,
)

# Typed tables in load order (parents before children).
ENTITIES: tuple[Entity, ...] = (
    CUSTOMERS,
    SUPPLIERS,
    SHIPPING_TIER,
    ORDERS,
    PRODUCTS,
    PAYMENT_METHODS,
    ORDER_ITEMS,
    PAYMENTS,
    RETURNS,
    ADDRESSES,
)

BY_NAME = {e.name: e for e in ENTITIES}
BY_RAW_NAME = {e.raw_name: e for e in ENTITIES}

# Raw export tables, in the order the shop lists them.
RAW_TABLES: tuple[str, ...] = (
    "customers",
    "suppliers",
    "shipping_tier",
    "payment_methods",
    "products",
    "shop_orders",
    "orders_items",
    "payments",
    "order_returns",
    "addresses",
)

# Key column of each keyed raw table (order_returns has none).
RAW_KEYS: dict[str, str] = {
    e.raw_name: e.key for e in ENTITIES if e.key is not None
}
