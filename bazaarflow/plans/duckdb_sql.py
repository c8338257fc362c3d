"""Independent DuckDB formulations of the jobs, used to check their results.

Each constant is one DuckDB query over the raw export tables registered as
views under their own names. The typing rules are restated here in DuckDB's
dialect rather than derived from the Spark code, so a test comparing the two
catches a mistake in either. Row order of an export is DuckDB's scan order
(``row_number() OVER ()``), which follows the file.
"""

from __future__ import annotations

# --- expression templates -------------------------------------------------

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _clean(c: str) -> str:
    return f"NULLIF(trim(CAST({c} AS VARCHAR), {_WS}), '')"


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _plain(c: str, t: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({c}, {_PLAIN}) THEN TRY_CAST({c} AS {t}) END"


def _rupees(c: str) -> str:
    r = f"regexp_replace({c}, '[₹,]', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({r}, {_PLAIN}) "
        f"THEN TRY_CAST(trunc(TRY_CAST({r} AS DECIMAL(38,6))) AS INTEGER) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}\\.[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%d-%m-%Y %H.%M') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def _len_ok(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c})) <= {n}, true)"


def _cleaned(table: str, cols: list[str]) -> str:
    body = ", ".join(f"{_clean(c)} AS {c}" for c in cols)
    return f"SELECT {body}, row_number() OVER () AS __pos FROM {table}"


# --- typed rows before rejection (t_*) and accepted rows (a_*) -------------

_TYPED = f"""
c_customers AS ({_cleaned("customers", ["CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "DateOfBirth", "RegistrationDate", "PreferredPaymentMethodID"])}),
t_customers AS (
  SELECT CustomerID, FirstName, LastName, Email, {_digits("PhoneNumber")} AS PhoneNumber,
         {_date("DateOfBirth")} AS DateOfBirth, {_date("RegistrationDate")} AS RegistrationDate,
         PreferredPaymentMethodID, __pos
  FROM c_customers),
a_customers AS (
  SELECT * FROM t_customers
  WHERE CustomerID IS NOT NULL AND Email IS NOT NULL
    AND {_len_ok("CustomerID", 50)} AND {_len_ok("FirstName", 100)} AND {_len_ok("LastName", 100)}
    AND {_len_ok("Email", 255)} AND {_len_ok("PreferredPaymentMethodID", 50)}),
c_suppliers AS ({_cleaned("suppliers", ["SupplierID", "SupplierName", "SupplierEmail", "City"])}),
t_suppliers AS (SELECT * FROM c_suppliers),
a_suppliers AS (
  SELECT * FROM t_suppliers
  WHERE SupplierID IS NOT NULL AND {_len_ok("SupplierID", 50)} AND {_len_ok("SupplierName", 255)}
    AND {_len_ok("SupplierEmail", 255)} AND {_len_ok("City", 50)}),
c_shipping_tier AS ({_cleaned("shipping_tier", ["ShippingTierID", "TierName", "Cost_Rs", "Max_Delivery_Days"])}),
t_shipping_tier AS (
  SELECT ShippingTierID, TierName, {_whole("Cost_Rs")} AS Cost_Rs,
         {_whole("Max_Delivery_Days")} AS Max_Delivery_Days, __pos
  FROM c_shipping_tier),
a_shipping_tier AS (
  SELECT * FROM t_shipping_tier
  WHERE ShippingTierID IS NOT NULL AND {_len_ok("ShippingTierID", 50)} AND {_len_ok("TierName", 255)}),
c_orders AS ({_cleaned("shop_orders", ["OrderID", "CustomerID", "OrderDate", "ShippingDate", "ExpectedDeliveryDate", "ActualDeliveryDate", "ShippingTierID", "SupplierID", "OrderChannel"])}),
t_orders AS (
  SELECT OrderID, CustomerID, {_ts("OrderDate")} AS OrderDate, {_ts("ShippingDate")} AS ShippingDate,
         {_ts("ExpectedDeliveryDate")} AS ExpectedDeliveryDate,
         {_ts("ActualDeliveryDate")} AS ActualDeliveryDate, ShippingTierID, SupplierID, OrderChannel, __pos
  FROM c_orders),
a_orders AS (
  SELECT * FROM t_orders
  WHERE OrderID IS NOT NULL AND OrderDate IS NOT NULL AND {_len_ok("OrderID", 50)}
    AND {_len_ok("CustomerID", 50)} AND {_len_ok("ShippingTierID", 50)} AND {_len_ok("SupplierID", 50)}),
c_products AS ({_cleaned("products", ["Product_ID", "Product_Name", "Product_Category", "Product_Sub_Category", "Product_Rating", "Number_of_product_ratings", "Discounted_Price", "Actual_Price"])}),
t_products AS (
  SELECT Product_ID, Product_Name, Product_Category, Product_Sub_Category,
         {_plain("Product_Rating")} AS Product_Rating,
         {_plain("Number_of_product_ratings")} AS Number_of_product_ratings,
         {_rupees("Discounted_Price")} AS Discounted_Price, {_rupees("Actual_Price")} AS Actual_Price, __pos
  FROM c_products),
a_products AS (
  SELECT * FROM t_products
  WHERE Product_ID IS NOT NULL AND Product_Name IS NOT NULL AND {_len_ok("Product_ID", 50)}
    AND {_len_ok("Product_Name", 255)} AND {_len_ok("Product_Category", 255)}
    AND {_len_ok("Product_Sub_Category", 100)}),
c_payment_methods AS ({_cleaned("payment_methods", ["PaymentMethodID", "MethodName"])}),
t_payment_methods AS (SELECT * FROM c_payment_methods),
a_payment_methods AS (
  SELECT * FROM t_payment_methods
  WHERE PaymentMethodID IS NOT NULL AND {_len_ok("PaymentMethodID", 50)} AND {_len_ok("MethodName", 255)}),
c_order_items AS ({_cleaned("orders_items", ["OrderItemID", "OrderID", "ProductID", "Quantity"])}),
t_order_items AS (
  SELECT OrderItemID, OrderID, ProductID, {_whole("Quantity")} AS Quantity, __pos FROM c_order_items),
a_order_items AS (
  SELECT * FROM t_order_items
  WHERE OrderItemID IS NOT NULL AND {_len_ok("OrderItemID", 50)} AND {_len_ok("OrderID", 50)}
    AND {_len_ok("ProductID", 50)}),
c_payments AS ({_cleaned("payments", ["PaymentID", "OrderID", "PaymentDate", "GiftCardUsage", "GiftCardAmount", "CouponUsage", "CouponAmount", "PaymentMethodID"])}),
t_payments AS (
  SELECT PaymentID, OrderID, {_ts("PaymentDate")} AS PaymentDate, GiftCardUsage,
         {_plain("GiftCardAmount")} AS GiftCardAmount, CouponUsage,
         {_plain("CouponAmount")} AS CouponAmount, PaymentMethodID, __pos
  FROM c_payments),
a_payments AS (
  SELECT * FROM t_payments
  WHERE PaymentID IS NOT NULL AND {_len_ok("PaymentID", 50)} AND {_len_ok("OrderID", 50)}
    AND {_len_ok("GiftCardUsage", 30)} AND {_len_ok("CouponUsage", 30)} AND {_len_ok("PaymentMethodID", 50)}),
c_returns AS ({_cleaned("order_returns", ["OrderID", "Return_reason"])}),
t_returns AS (SELECT * FROM c_returns),
a_returns AS (
  SELECT * FROM t_returns WHERE {_len_ok("OrderID", 50)} AND {_len_ok("Return_reason", 500)}),
c_addresses AS ({_cleaned("addresses", ["AddressID", "CustomerID", "AddressLine1", "City", "State", "PinCode", "AddressType"])}),
t_addresses AS (
  SELECT AddressID, CustomerID, AddressLine1, City, State, {_plain("PinCode", "FLOAT")} AS PinCode,
         AddressType, __pos
  FROM c_addresses),
a_addresses AS (
  SELECT * FROM t_addresses
  WHERE AddressID IS NOT NULL AND {_len_ok("AddressID", 255)} AND {_len_ok("CustomerID", 255)}
    AND {_len_ok("AddressLine1", 500)} AND {_len_ok("City", 255)} AND {_len_ok("State", 255)}
    AND {_len_ok("AddressType", 255)})"""

# Fact rows, item-level revenue and helpers shared by several queries.
_DERIVED = """
fact AS (
  SELECT pay.PaymentID AS Payment_ID, c.CustomerID AS Customer_ID, p.Product_ID,
         o.OrderID AS Order_ID, a.AddressID AS Address_ID,
         CAST(oi.Quantity AS BIGINT) * CAST(p.Discounted_Price AS BIGINT) AS Sales_amount,
         oi.Quantity AS Quantity_purchased, p.Actual_Price AS Actual_price,
         p.Discounted_Price AS Discounted_price
  FROM a_orders o
  JOIN a_order_items oi ON o.OrderID = oi.OrderID
  JOIN a_products p ON oi.ProductID = p.Product_ID
  JOIN a_customers c ON o.CustomerID = c.CustomerID
  JOIN a_payments pay ON o.OrderID = pay.OrderID
  JOIN a_addresses a ON o.CustomerID = a.CustomerID),
orders_once AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY __pos) rn FROM a_orders) WHERE rn = 1),
items_once AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderItemID ORDER BY __pos) rn FROM a_order_items) WHERE rn = 1),
products_latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Product_ID ORDER BY __pos DESC) rn FROM a_products) WHERE rn = 1),
customers_latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY __pos DESC) rn FROM a_customers) WHERE rn = 1),
suppliers_latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SupplierID ORDER BY __pos DESC) rn FROM a_suppliers) WHERE rn = 1),
ilr AS (
  SELECT i.OrderItemID, i.OrderID, o.CustomerID, i.ProductID, CAST(o.OrderDate AS DATE) AS order_date,
         o.OrderChannel, i.Quantity, p.Discounted_Price AS unit_price,
         CAST(i.Quantity AS BIGINT) * CAST(p.Discounted_Price AS BIGINT) AS amount,
         p.Product_Category AS category, p.Product_Name AS product_name
  FROM items_once i
  JOIN orders_once o ON i.OrderID = o.OrderID
  JOIN products_latest p ON i.ProductID = p.Product_ID)"""

_WITH = "WITH" + _TYPED + "," + _DERIVED + "\n"


def _silver(entity: str, cols: str) -> str:
    return _WITH + f"SELECT {cols} FROM a_{entity}"


SILVER_CUSTOMERS = _silver(
    "customers",
    "CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate, PreferredPaymentMethodID",
)
SILVER_SUPPLIERS = _silver("suppliers", "SupplierID, SupplierName, SupplierEmail, City")
SILVER_SHIPPING_TIER = _silver("shipping_tier", "ShippingTierID, TierName, Cost_Rs, Max_Delivery_Days")
SILVER_ORDERS = _silver(
    "orders",
    "OrderID, CustomerID, OrderDate, ShippingDate, ExpectedDeliveryDate, ActualDeliveryDate, "
    "ShippingTierID, SupplierID, OrderChannel",
)
SILVER_PRODUCTS = _silver(
    "products",
    "Product_ID, Product_Name, Product_Category, Product_Sub_Category, Product_Rating, "
    "Number_of_product_ratings, Discounted_Price, Actual_Price",
)
SILVER_PAYMENT_METHODS = _silver("payment_methods", "PaymentMethodID, MethodName")
SILVER_ORDER_ITEMS = _silver("order_items", "OrderItemID, OrderID, ProductID, Quantity")
SILVER_PAYMENTS = _silver(
    "payments",
    "PaymentID, OrderID, PaymentDate, GiftCardUsage, GiftCardAmount, CouponUsage, CouponAmount, PaymentMethodID",
)
SILVER_RETURNS = _silver("returns", "OrderID, Return_reason")
SILVER_ADDRESSES = _silver("addresses", "AddressID, CustomerID, AddressLine1, City, State, PinCode, AddressType")

TOTAL_SALES_BY_CITY = _WITH + """
SELECT a.City AS city, CAST(SUM(f.Sales_amount) AS BIGINT) AS total_sales
FROM fact f JOIN a_addresses a ON f.Address_ID = a.AddressID
GROUP BY a.City"""

SALES_BY_PAYMENT_METHOD = _WITH + """
SELECT p.PaymentMethodID AS payment_method, COUNT(*) AS number_of_transactions,
       CAST(SUM(f.Sales_amount) AS BIGINT) AS total_sales
FROM fact f JOIN a_payments p ON f.Payment_ID = p.PaymentID
GROUP BY p.PaymentMethodID
ORDER BY total_sales DESC NULLS LAST, payment_method ASC NULLS LAST"""

SALES_BY_STATE_CITY_ROLLUP = _WITH + """
SELECT CAST(GROUPING(a.State) + GROUPING(a.City) AS INTEGER) AS level, a.State AS state, a.City AS city,
       COUNT(*) AS fact_rows, CAST(SUM(f.Sales_amount) AS BIGINT) AS total_sales
FROM fact f JOIN a_addresses a ON f.Address_ID = a.AddressID
GROUP BY ROLLUP (a.State, a.City)"""

# --- profiling over the raw tables ----------------------------------------

_RAW_COLUMNS = {
    "customers": ["CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "DateOfBirth", "RegistrationDate", "PreferredPaymentMethodID"],
    "suppliers": ["SupplierID", "SupplierName", "SupplierEmail", "City"],
    "shipping_tier": ["ShippingTierID", "TierName", "Cost_Rs", "Max_Delivery_Days"],
    "payment_methods": ["PaymentMethodID", "MethodName"],
    "products": ["Product_ID", "Product_Name", "Product_Category", "Product_Sub_Category", "Product_Rating", "Number_of_product_ratings", "Discounted_Price", "Actual_Price"],
    "shop_orders": ["OrderID", "CustomerID", "OrderDate", "ShippingDate", "ExpectedDeliveryDate", "ActualDeliveryDate", "ShippingTierID", "SupplierID", "OrderChannel"],
    "orders_items": ["OrderItemID", "OrderID", "ProductID", "Quantity"],
    "payments": ["PaymentID", "OrderID", "PaymentDate", "GiftCardUsage", "GiftCardAmount", "CouponUsage", "CouponAmount", "PaymentMethodID"],
    "order_returns": ["OrderID", "Return_reason"],
    "addresses": ["AddressID", "CustomerID", "AddressLine1", "City", "State", "PinCode", "AddressType"],
}
# Numeric raw columns (the rest are text).
_NUMERIC = {("orders_items", "Quantity"), ("payments", "GiftCardAmount"), ("payments", "CouponAmount")}
_KEYS = {
    "customers": "CustomerID", "suppliers": "SupplierID", "shipping_tier": "ShippingTierID",
    "payment_methods": "PaymentMethodID", "products": "Product_ID", "shop_orders": "OrderID",
    "orders_items": "OrderItemID", "payments": "PaymentID", "addresses": "AddressID",
}

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) AS row_count FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
    for c in cols
)

DUPLICATE_ROW_COUNT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) FILTER (WHERE n > 1) AS repeated_rows, "
    f"CAST(coalesce(SUM(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY ALL_COLUMNS)".replace("ALL_COLUMNS", ", ".join(cols))
    for t, cols in _RAW_COLUMNS.items()
)

DUPLICATE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in _KEYS.items()
)

DUPLICATE_KEY_COUNT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"(SELECT COUNT(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING COUNT(*) > 1)) AS repeated_keys"
    for t, k in _KEYS.items()
)


def _stats(t: str, c: str) -> str:
    if (t, c) in _NUMERIC:
        v = f"CAST({c} AS DOUBLE)"
        return (
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) AS count, AVG({v}) AS mean, "
            f"STDDEV_SAMP({v}) AS stddev, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, "
            f"CAST(MIN({c}) AS DOUBLE) AS min_number, CAST(MAX({c}) AS DOUBLE) AS max_number FROM {t}"
        )
    x = f"trim({c}, ' ')"
    num = (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"
    )
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) AS count, AVG({num}) AS mean, "
        f"STDDEV_SAMP({num}) AS stddev, MIN({c}) AS min_text, MAX({c}) AS max_text, "
        f"CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM {t}"
    )


SUMMARY_STATS = "\nUNION ALL\n".join(_stats(t, c) for t, cols in _RAW_COLUMNS.items() for c in cols)

ORDERS_WITHOUT_CUSTOMER = """
SELECT o.* FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.CustomerID = o.CustomerID)"""

# --- rule reports over typed tables ---------------------------------------

_NOT_NULL_RULES = [
    ("customers", "CustomerID"), ("customers", "Email"), ("suppliers", "SupplierID"),
    ("shipping_tier", "ShippingTierID"), ("orders", "OrderID"), ("orders", "OrderDate"),
    ("products", "Product_ID"), ("products", "Product_Name"), ("payment_methods", "PaymentMethodID"),
    ("order_items", "OrderItemID"), ("payments", "PaymentID"), ("addresses", "AddressID"),
]
_LENGTH_RULES = [
    ("customers", "CustomerID", 50), ("customers", "FirstName", 100), ("customers", "LastName", 100),
    ("customers", "Email", 255), ("customers", "PreferredPaymentMethodID", 50),
    ("suppliers", "SupplierID", 50), ("suppliers", "SupplierName", 255), ("suppliers", "SupplierEmail", 255),
    ("suppliers", "City", 50), ("shipping_tier", "ShippingTierID", 50), ("shipping_tier", "TierName", 255),
    ("orders", "OrderID", 50), ("orders", "CustomerID", 50), ("orders", "ShippingTierID", 50),
    ("orders", "SupplierID", 50), ("products", "Product_ID", 50), ("products", "Product_Name", 255),
    ("products", "Product_Category", 255), ("products", "Product_Sub_Category", 100),
    ("payment_methods", "PaymentMethodID", 50), ("payment_methods", "MethodName", 255),
    ("order_items", "OrderItemID", 50), ("order_items", "OrderID", 50), ("order_items", "ProductID", 50),
    ("payments", "PaymentID", 50), ("payments", "OrderID", 50), ("payments", "GiftCardUsage", 30),
    ("payments", "CouponUsage", 30), ("payments", "PaymentMethodID", 50), ("returns", "OrderID", 50),
    ("returns", "Return_reason", 500), ("addresses", "AddressID", 255), ("addresses", "CustomerID", 255),
    ("addresses", "AddressLine1", 500), ("addresses", "City", 255), ("addresses", "State", 255),
    ("addresses", "AddressType", 255),
]
_PK_RULES = [
    ("customers", "CustomerID"), ("suppliers", "SupplierID"), ("shipping_tier", "ShippingTierID"),
    ("orders", "OrderID"), ("products", "Product_ID"), ("payment_methods", "PaymentMethodID"),
    ("order_items", "OrderItemID"), ("payments", "PaymentID"), ("addresses", "AddressID"),
]
_FK_RULES = [
    ("orders", "CustomerID", "customers", "CustomerID"), ("orders", "SupplierID", "suppliers", "SupplierID"),
    ("orders", "ShippingTierID", "shipping_tier", "ShippingTierID"), ("order_items", "OrderID", "orders", "OrderID"),
    ("order_items", "ProductID", "products", "Product_ID"), ("payments", "OrderID", "orders", "OrderID"),
    ("returns", "OrderID", "orders", "OrderID"), ("addresses", "CustomerID", "customers", "CustomerID"),
]

_NOT_NULL_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM t_{t}"
    for t, c in _NOT_NULL_RULES
)
_LENGTH_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"COUNT(*) FILTER (WHERE length(rtrim({c})) > {n}) AS violations FROM t_{t}"
    for t, c, n in _LENGTH_RULES
)
_PK_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, COUNT(*) AS repeated_keys, "
    f"CAST(coalesce(SUM(n), 0) AS BIGINT) AS rows_involved "
    f"FROM (SELECT {k}, COUNT(*) AS n FROM a_{t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)"
    for t, k in _PK_RULES
)
_FK_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column, "
    f"COUNT(*) AS violations FROM a_{ct} ch WHERE ch.{cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM a_{pt} pa WHERE pa.{pc} = ch.{cc})"
    for ct, cc, pt, pc in _FK_RULES
)

NOT_NULL_VIOLATIONS = _WITH + _NOT_NULL_ROWS
MAX_LENGTH_VIOLATIONS = _WITH + _LENGTH_ROWS
PRIMARY_KEY_VIOLATIONS = _WITH + _PK_ROWS
FOREIGN_KEY_VIOLATIONS = _WITH + _FK_ROWS
QUALITY_REPORT = _WITH + f"""
SELECT table_name, 'not_null' AS rule, column_name, violations, true AS rejects FROM ({_NOT_NULL_ROWS})
UNION ALL
SELECT table_name, 'max_length' AS rule, column_name, violations, true AS rejects FROM ({_LENGTH_ROWS})
UNION ALL
SELECT table_name, 'primary_key' AS rule, key_column AS column_name, repeated_keys AS violations,
       false AS rejects FROM ({_PK_ROWS})
UNION ALL
SELECT child_table AS table_name, 'foreign_key' AS rule, child_column AS column_name, violations,
       false AS rejects FROM ({_FK_ROWS})"""

# --- item-level and business reports --------------------------------------

ITEM_LEVEL_REVENUE = _WITH + """
SELECT OrderItemID, OrderID, CustomerID, ProductID, order_date, OrderChannel, Quantity, unit_price, amount
FROM ilr"""

MONTHLY_SALES_BY_CHANNEL = _WITH + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, OrderChannel AS channel,
       COUNT(DISTINCT OrderID) AS orders, COUNT(*) AS items,
       CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(amount) AS BIGINT) AS revenue
FROM ilr GROUP BY 1, 2"""

TOP_PRODUCTS_BY_CATEGORY = _WITH + """
SELECT category, CAST(rank AS INTEGER) AS rank, ProductID, product_name, units, revenue FROM (
  SELECT category, ProductID, product_name, units, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, ProductID ASC) AS rank
  FROM (SELECT category, ProductID, any_value(product_name) AS product_name,
               CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(amount) AS BIGINT) AS revenue
        FROM ilr GROUP BY category, ProductID))
WHERE rank <= 10"""

DELIVERY_PERFORMANCE_BY_TIER = _WITH + """
SELECT o.ShippingTierID, any_value(t.TierName) AS tier_name, COUNT(*) AS orders,
       COUNT(o.ShippingDate) AS shipped, COUNT(o.ActualDeliveryDate) AS delivered,
       COUNT(*) FILTER (WHERE o.ActualDeliveryDate > o.ExpectedDeliveryDate) AS late,
       CAST(COUNT(*) FILTER (WHERE o.ActualDeliveryDate > o.ExpectedDeliveryDate) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE o.ActualDeliveryDate IS NOT NULL AND o.ExpectedDeliveryDate IS NOT NULL), 0)
         AS late_rate,
       AVG(epoch(o.ActualDeliveryDate - o.ShippingDate) / 86400.0) AS avg_delivery_days
FROM orders_once o
LEFT JOIN (SELECT ShippingTierID, any_value(TierName) AS TierName FROM a_shipping_tier GROUP BY 1) t
  ON o.ShippingTierID = t.ShippingTierID
GROUP BY o.ShippingTierID"""

RETURN_RATE_BY_CATEGORY = _WITH + """
SELECT category, COUNT(*) AS orders, COUNT(*) FILTER (WHERE returned) AS returned_orders,
       CAST(COUNT(*) FILTER (WHERE returned) AS DOUBLE) / COUNT(*) AS return_rate
FROM (SELECT DISTINCT i.OrderID, i.category,
             EXISTS (SELECT 1 FROM a_returns r WHERE r.OrderID = i.OrderID) AS returned
      FROM ilr i)
GROUP BY category"""

CUSTOMER_RFM_SUMMARY = _WITH + """
SELECT o.CustomerID, MIN(o.OrderDate) AS first_order_at, MAX(o.OrderDate) AS last_order_at,
       COUNT(*) AS orders, any_value(r.revenue) AS revenue,
       CAST(DATE '2025-01-01' - CAST(MAX(o.OrderDate) AS DATE) AS INTEGER) AS recency_days
FROM orders_once o
LEFT JOIN (SELECT CustomerID, CAST(SUM(amount) AS BIGINT) AS revenue FROM ilr GROUP BY 1) r
  ON o.CustomerID = r.CustomerID
WHERE o.CustomerID IS NOT NULL
GROUP BY o.CustomerID"""

SUPPLIER_DELIVERY_SUMMARY = _WITH + """
SELECT o.SupplierID, any_value(s.SupplierName) AS supplier_name, any_value(s.City) AS city,
       COUNT(*) AS orders, COUNT(o.ActualDeliveryDate) AS delivered,
       COUNT(*) FILTER (WHERE o.ActualDeliveryDate > o.ExpectedDeliveryDate) AS late,
       CAST(COUNT(*) FILTER (WHERE o.ActualDeliveryDate > o.ExpectedDeliveryDate) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE o.ActualDeliveryDate IS NOT NULL AND o.ExpectedDeliveryDate IS NOT NULL), 0)
         AS late_rate
FROM orders_once o LEFT JOIN suppliers_latest s ON o.SupplierID = s.SupplierID
WHERE o.SupplierID IS NOT NULL
GROUP BY o.SupplierID"""

DISCOUNT_USAGE_BY_METHOD = _WITH + """
SELECT p.PaymentMethodID AS payment_method, any_value(m.MethodName) AS method_name, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE lower(p.GiftCardUsage) = 'yes') AS gift_card_payments,
       SUM(p.GiftCardAmount) AS gift_card_total,
       COUNT(*) FILTER (WHERE lower(p.CouponUsage) = 'yes') AS coupon_payments,
       SUM(p.CouponAmount) AS coupon_total
FROM a_payments p
LEFT JOIN (SELECT PaymentMethodID, any_value(MethodName) AS MethodName FROM a_payment_methods GROUP BY 1) m
  ON p.PaymentMethodID = m.PaymentMethodID
GROUP BY p.PaymentMethodID"""

MONTHLY_COHORT_RETENTION = _WITH + """
, cm AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month
         FROM a_orders WHERE CustomerID IS NOT NULL),
coh AS (SELECT CustomerID, MIN(month) AS cohort_month FROM cm GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, cm.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, COUNT(*) AS active_customers,
       CAST(COUNT(*) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM cm JOIN coh USING (CustomerID) JOIN sizes s ON s.cohort_month = coh.cohort_month
GROUP BY 1, 2"""

FACT_FANOUT_BY_ORDER = _WITH + """
SELECT o.OrderID, o.order_rows, i.item_rows, i.matched_item_rows,
       coalesce(c.n, 0) AS customer_rows, coalesce(p.n, 0) AS payment_rows,
       coalesce(a.n, 0) AS address_rows, coalesce(f.n, 0) AS fact_rows
FROM (SELECT OrderID, COUNT(*) AS order_rows, any_value(CustomerID) AS CustomerID FROM a_orders GROUP BY 1) o
JOIN (SELECT it.OrderID, COUNT(*) AS item_rows, CAST(coalesce(SUM(pc.n), 0) AS BIGINT) AS matched_item_rows
      FROM a_order_items it
      LEFT JOIN (SELECT Product_ID, COUNT(*) AS n FROM a_products GROUP BY 1) pc ON it.ProductID = pc.Product_ID
      GROUP BY it.OrderID) i ON i.OrderID = o.OrderID
LEFT JOIN (SELECT CustomerID, COUNT(*) AS n FROM a_customers GROUP BY 1) c ON c.CustomerID = o.CustomerID
LEFT JOIN (SELECT OrderID, COUNT(*) AS n FROM a_payments GROUP BY 1) p ON p.OrderID = o.OrderID
LEFT JOIN (SELECT CustomerID, COUNT(*) AS n FROM a_addresses GROUP BY 1) a ON a.CustomerID = o.CustomerID
LEFT JOIN (SELECT Order_ID, COUNT(*) AS n FROM fact GROUP BY 1) f ON f.Order_ID = o.OrderID"""

ORDERS_WITHOUT_PAYMENT = _WITH + """
SELECT OrderID, CustomerID, OrderDate, ShippingDate, ExpectedDeliveryDate, ActualDeliveryDate,
       ShippingTierID, SupplierID, OrderChannel
FROM orders_once o
WHERE NOT EXISTS (SELECT 1 FROM a_payments p WHERE p.OrderID = o.OrderID)"""

CUSTOMERS_WITHOUT_ORDERS = _WITH + """
SELECT CustomerID, FirstName, LastName, Email, RegistrationDate
FROM customers_latest c
WHERE NOT EXISTS (SELECT 1 FROM a_orders o WHERE o.CustomerID = c.CustomerID)"""

CUSTOMER_ORDER_GAPS = _WITH + """
SELECT CustomerID, OrderID, OrderDate,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       epoch(OrderDate - lag(OrderDate) OVER w) / 86400.0 AS days_since_previous
FROM orders_once WHERE CustomerID IS NOT NULL
WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate, OrderID)"""

CATALOG_SUMMARY_BY_CATEGORY = _WITH + """
SELECT Product_Category AS category, COUNT(*) AS products, COUNT(Product_Rating) AS rated_products,
       AVG(Product_Rating) AS avg_rating,
       SUM(Product_Rating * Number_of_product_ratings) FILTER (WHERE Product_Rating IS NOT NULL
           AND Number_of_product_ratings > 0)
         / SUM(Number_of_product_ratings) FILTER (WHERE Product_Rating IS NOT NULL
           AND Number_of_product_ratings > 0) AS weighted_rating,
       AVG((Actual_Price - Discounted_Price) / CAST(Actual_Price AS DOUBLE))
         FILTER (WHERE Actual_Price > 0 AND Discounted_Price IS NOT NULL) AS avg_discount_share
FROM products_latest GROUP BY Product_Category"""

CUSTOMERS_LATEST_UPSERT = _WITH + """
SELECT CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate,
       PreferredPaymentMethodID
FROM customers_latest"""

PRODUCTS_LATEST_UPSERT = _WITH + """
SELECT Product_ID, Product_Name, Product_Category, Product_Sub_Category, Product_Rating,
       Number_of_product_ratings, Discounted_Price, Actual_Price
FROM products_latest"""

ORDERS_DEDUP_MERGE = _WITH + """
SELECT OrderID, CustomerID, OrderDate, ShippingDate, ExpectedDeliveryDate, ActualDeliveryDate,
       ShippingTierID, SupplierID, OrderChannel
FROM orders_once"""

CUSTOMER_CHANGE_HISTORY = _WITH + """
, v AS (SELECT CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate,
               PreferredPaymentMethodID, MIN(__pos) AS first_pos, MAX(__pos) AS last_pos
        FROM a_customers
        GROUP BY CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate,
                 PreferredPaymentMethodID)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY first_pos) AS INTEGER) AS version,
       FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate, PreferredPaymentMethodID,
       last_pos = MAX(last_pos) OVER (PARTITION BY CustomerID) AS is_current
FROM v"""

FREQUENT_PRODUCT_PAIRS = _WITH + """
, b AS (SELECT DISTINCT OrderID, ProductID FROM ilr)
SELECT x.ProductID AS product_a, y.ProductID AS product_b, COUNT(*) AS orders,
       COUNT(*) / (SELECT CAST(COUNT(DISTINCT OrderID) AS DOUBLE) FROM ilr) AS support
FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID
GROUP BY 1, 2 HAVING COUNT(*) >= 5"""

# The shared CTEs (typed, accepted, fact and item-level rows) for ad-hoc checks.
SHARED_CTES = _WITH

# Row counts of the accepted typed tables.
ACCEPTED_COUNTS = _WITH + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM a_{t}"
    for t in ("customers", "suppliers", "shipping_tier", "orders", "products", "payment_methods",
              "order_items", "payments", "returns", "addresses")
)

LOAD_SUMMARY = _WITH + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM t_{t}) AS input_rows, "
    f"(SELECT COUNT(*) FROM a_{t}) AS accepted_rows, "
    f"(SELECT COUNT(*) FROM t_{t}) - (SELECT COUNT(*) FROM a_{t}) AS rejected_rows"
    for t in ("customers", "suppliers", "shipping_tier", "orders", "products", "payment_methods",
              "order_items", "payments", "returns", "addresses")
)

# --- order reports and quarantine -------------------------------------------

ORDER_SUMMARY = _WITH + """
SELECT o.OrderID, o.CustomerID, o.OrderDate, o.OrderChannel,
       (SELECT COUNT(*) FROM ilr i WHERE i.OrderID = o.OrderID) AS items,
       (SELECT CAST(SUM(i.Quantity) AS BIGINT) FROM ilr i WHERE i.OrderID = o.OrderID) AS units,
       (SELECT CAST(SUM(i.amount) AS BIGINT) FROM ilr i WHERE i.OrderID = o.OrderID) AS revenue,
       (SELECT COUNT(*) FROM a_payments p WHERE p.OrderID = o.OrderID) AS payments,
       (SELECT SUM(p.GiftCardAmount) FROM a_payments p WHERE p.OrderID = o.OrderID) AS gift_card_total,
       (SELECT SUM(p.CouponAmount) FROM a_payments p WHERE p.OrderID = o.OrderID) AS coupon_total,
       EXISTS (SELECT 1 FROM a_returns r WHERE r.OrderID = o.OrderID) AS returned
FROM orders_once o"""

RETURN_REASONS = _WITH + """
, reasons AS (SELECT DISTINCT lower(Return_reason) AS reason, OrderID FROM a_returns)
SELECT r.reason, COUNT(DISTINCT r.OrderID) AS returned_orders, CAST(SUM(i.amount) AS BIGINT) AS revenue
FROM reasons r LEFT JOIN ilr i ON r.OrderID = i.OrderID
GROUP BY r.reason"""

REVENUE_BY_STATE_MONTH = _WITH + """
, homes AS (
  SELECT CustomerID, State FROM a_addresses WHERE lower(AddressType) = 'home'
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY AddressID) = 1)
SELECT h.State AS state, CAST(date_trunc('month', i.order_date) AS DATE) AS month,
       COUNT(*) AS items, CAST(SUM(i.amount) AS BIGINT) AS revenue
FROM ilr i LEFT JOIN homes h ON i.CustomerID = h.CustomerID
GROUP BY 1, 2"""

OPEN_ORDERS_BY_DAY = _WITH + """
, o AS (SELECT CAST(OrderDate AS DATE) AS placed, CAST(ActualDeliveryDate AS DATE) AS delivered FROM orders_once),
days AS (SELECT placed AS day FROM o UNION SELECT delivered FROM o WHERE delivered IS NOT NULL)
SELECT d.day, COUNT(*) FILTER (WHERE o.placed = d.day) AS placed,
       COUNT(*) FILTER (WHERE o.delivered = d.day) AS delivered,
       COUNT(*) FILTER (WHERE o.placed <= d.day AND (o.delivered IS NULL OR o.delivered > d.day)) AS open
FROM days d CROSS JOIN o
GROUP BY d.day"""

SALES_BY_PAYMENT_METHOD_NAME = f"""
SELECT s.payment_method, m.method_name, s.number_of_transactions, s.total_sales
FROM ({SALES_BY_PAYMENT_METHOD}) s
LEFT JOIN (SELECT PaymentMethodID, MAX(MethodName) AS method_name FROM ({SILVER_PAYMENT_METHODS}) GROUP BY 1) m
  ON s.payment_method = m.PaymentMethodID
ORDER BY s.total_sales DESC NULLS LAST, s.payment_method ASC NULLS LAST"""

_RAW_NAMES = {"orders": "shop_orders", "order_items": "orders_items", "returns": "order_returns"}


def _broken(table: str, rule: str, column: str, condition: str) -> str:
    raw = _RAW_NAMES.get(table, table)
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"CAST(r.{_RAW_COLUMNS[raw][0]} AS VARCHAR) AS raw_key, CAST(r.{column} AS VARCHAR) AS raw_value, "
        f"COUNT(*) OVER () AS quarantined_rows "
        f"FROM t_{table} t JOIN (SELECT *, row_number() OVER () AS __pos FROM {raw}) r ON t.__pos = r.__pos "
        f"WHERE {condition}"
    )


# All columns but the raw record, whose text form is each engine's own.
QUARANTINE_BY_RULE = _WITH + "\nUNION ALL\n".join(
    [_broken(t, "not_null", c, f"t.{c} IS NULL") for t, c in _NOT_NULL_RULES]
    + [_broken(t, "max_length", c, f"length(rtrim(t.{c})) > {n}") for t, c, n in _LENGTH_RULES]
)
