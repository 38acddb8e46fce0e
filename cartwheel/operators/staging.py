"""Silver models: one cleaned row per stored row, nothing filtered or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import MARGIN, line_revenue


def stg_customers(customers: DataFrame) -> DataFrame:
    """Names trimmed of spaces; email trimmed, then lower-cased.

    ``trim`` removes only U+0020 spaces, so tabs and inner spaces stay.
    Addresses that differ only in case become equal here but are not merged.
    """
    return customers.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        F.lower(F.trim("email")).alias("email"),
        "country", "city", "signup_date", "customer_segment",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Name trimmed of spaces, plus unit_margin = unit_price - unit_cost."""
    return products.select(
        "product_id",
        F.trim("product_name").alias("product_name"),
        "category", "sub_category", "unit_price", "unit_cost",
        F.round(F.col("unit_price") - F.col("unit_cost"), 2).cast(MARGIN).alias("unit_margin"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with is_completed: status exactly 'completed'; NULL for NULL status."""
    return orders.select(
        "order_id", "customer_id", "order_date", "order_status", "payment_method", "shipping_cost",
        (F.col("order_status") == F.lit("completed")).alias("is_completed"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order lines with line_revenue, the net amount rounded to cents."""
    return items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct",
        line_revenue().alias("line_revenue"),
    )
