"""Reports served to downstream services: unrounded, money as floating point.

Row limits are validated like request parameters: a limit outside its range
raises ``ValueError`` instead of silently clamping.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import month_start
from cartwheel.functions.money import NET_SUM, as_amount, as_count, rounded_ratio
from cartwheel.operators.clv import estimated_clv
from cartwheel.operators.orders import product_sales, sales_orders
from cartwheel.operators.rfm import rfm_scores


def check_limit(limit: int, low: int, high: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, not {limit!r}")
    return limit


def revenue_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: total revenue, orders, average order value and customers;
    all four are 0 when nothing sold."""
    s = sales_orders(orders, items)
    totals = s.agg(
        F.coalesce(F.sum("order_value"), F.lit(Decimal(0))).cast(NET_SUM).alias("_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    aov = F.coalesce(rounded_ratio(as_amount(F.col("_revenue")), as_count(F.col("total_orders")), 12),
                     F.lit(Decimal(0)))
    return totals.select(
        F.col("_revenue").cast("double").alias("total_revenue"),
        "total_orders",
        aov.cast("double").alias("average_order_value"),
        "total_customers",
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month with sales: unrounded revenue and order count, newest first."""
    s = sales_orders(orders, items)
    return s.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("order_value").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
    ).orderBy(F.col("month").desc())


def top_rfm_customers(orders: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF,
                      limit: int = 50) -> DataFrame:
    """The ``limit`` (1-500) scored customers with the highest monetary value."""
    check_limit(limit, 1, 500)
    scored = rfm_scores(orders, items, as_of)
    return scored.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()) \
        .limit(limit) \
        .select("customer_id", "recency_days", "frequency", "monetary", "rfm_segment")


def top_estimated_clv(orders: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` (1-500) customers with the highest revenue grown by their
    lifespan in years."""
    check_limit(limit, 1, 500)
    return estimated_clv(orders, items) \
        .orderBy(F.col("estimated_clv").desc_nulls_last(), F.col("customer_id").asc()) \
        .limit(limit)


def product_performance(orders: DataFrame, items: DataFrame, products: DataFrame,
                        limit: int = 20) -> DataFrame:
    """The ``limit`` (1-200) best-selling products by completed revenue."""
    check_limit(limit, 1, 200)
    per_product = product_sales(orders, items).join(
        products.select("product_id", "product_name", "category"), "product_id", "inner")
    return per_product.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()) \
        .limit(limit) \
        .select("product_id", "product_name", "category",
                F.col("units").alias("total_units_sold"),
                F.col("revenue").cast("double").alias("total_revenue"))
