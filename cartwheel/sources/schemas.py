"""Declared schemas of the stored (Bronze) tables and the raw extracts.

Types follow the warehouse's DDL with ids widened to ``bigint``. The text
length limits are the warehouse's ``VARCHAR`` sizes, in characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("customer_segment", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("unit_cost", T.DecimalType(10, 2)),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_cost", T.DecimalType(10, 2)),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_pct", T.DecimalType(5, 2)),
])

DATE_DIM = T.StructType([
    T.StructField("date_key", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# Parents come before the tables that refer to them.
BRONZE = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "date_dim": DATE_DIM,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Raw extracts carry the same columns as text.
ORDER_FEED = T.StructType([T.StructField(f.name, T.StringType()) for f in ORDERS])
ITEM_FEED = T.StructType([T.StructField(f.name, T.StringType()) for f in ORDER_ITEMS])

RAW = {"order_feed": ORDER_FEED, "item_feed": ITEM_FEED}

KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}

# Columns that may not be NULL besides the key.
REQUIRED = {
    "customers": (),
    "products": (),
    "shop_orders": ("customer_id", "order_date"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
}

# Text length limits in characters (the warehouse's VARCHAR sizes).
LENGTH_LIMITS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "country": 100,
                  "city": 100, "customer_segment": 50},
    "products": {"product_name": 255, "category": 100, "sub_category": 100},
    "shop_orders": {"order_status": 50, "payment_method": 50},
    "order_items": {},
}

# Foreign keys: child table, column, parent table, parent column.
REFERENCES = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

ORDER_STATUSES = ("completed", "cancelled", "returned")
RFM_SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Lost", "Needs Attention")
