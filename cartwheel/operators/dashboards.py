"""Datasets behind the BI dashboards, built from the Gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import period_start
from cartwheel.functions.money import CENTS_SUM, mean_amount
from cartwheel.operators.marts import completed_facts


def executive_kpis(fct: DataFrame) -> DataFrame:
    """One row over completed order facts: revenue, orders, average order
    value (to cents) and distinct active customers."""
    done = completed_facts(fct)
    totals = done.agg(
        F.sum("order_revenue").cast(CENTS_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return totals.select(
        "total_revenue", "total_orders",
        mean_amount(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "active_customers",
    )


def revenue_trend(fct: DataFrame, grain: str = "day", periods: int = 7) -> DataFrame:
    """Completed revenue per day, Monday week or month, with the mean over this
    and up to ``periods - 1`` earlier periods that had sales."""
    if periods < 1:
        raise ValueError("periods must be at least 1")
    per = completed_facts(fct).groupBy(period_start("order_date", grain).alias("period")) \
        .agg(F.sum("order_revenue").cast(CENTS_SUM).alias("revenue"))
    trailing = Window.orderBy("period").rowsBetween(-(periods - 1), Window.currentRow)
    return per.select(
        "period", "revenue",
        mean_amount(F.sum("revenue").over(trailing), F.count("revenue").over(trailing)).alias("moving_avg"),
    )


def top_customers_by_clv(clv: DataFrame, n: int = 50) -> DataFrame:
    """The n customers with the highest estimated annual value."""
    return clv.orderBy(F.col("estimated_annual_clv").desc_nulls_last(), F.col("customer_id").asc()).limit(n)


def at_risk_customers(dim: DataFrame, min_days: int = 45) -> DataFrame:
    """Customers whose last completed order is more than ``min_days`` old."""
    return dim.filter(F.col("days_since_last_order") > min_days).select(
        "customer_id", "email", "country", "total_orders", "last_order_date",
        "days_since_last_order", "lifetime_revenue")


def category_sales(dim: DataFrame) -> DataFrame:
    """Revenue and units per category; unsold categories show 0."""
    return dim.groupBy("category").agg(
        F.sum("total_revenue").cast(CENTS_SUM).alias("revenue"),
        F.sum("total_units_sold").cast("long").alias("units_sold"),
    )


def top_products(dim: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest completed revenue."""
    return dim.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()).limit(n) \
        .select("product_id", "product_name", "category", "total_units_sold", "total_revenue")


def product_margins(dim: DataFrame) -> DataFrame:
    return dim.select("product_id", "product_name", "category", "unit_margin", "total_revenue")


def revenue_by_country_payment(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue and orders per customer country and payment method.

    Facts are combined per (customer, payment method) before the join, so a
    shared account joins as a handful of rows.
    """
    per_customer = completed_facts(fct).groupBy("customer_id", "payment_method").agg(
        F.sum("order_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_orders"))
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id", "inner")
    return joined.groupBy("country", "payment_method").agg(
        F.sum("_revenue").cast(CENTS_SUM).alias("revenue"),
        F.sum("_orders").cast("long").alias("orders"),
    )
