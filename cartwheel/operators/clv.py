"""Customer lifetime value: historical, forward-looking and by signup cohort."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import days_between, month_start
from cartwheel.functions.money import NET_SUM, as_amount, mean_amount, per_year, rounded_ratio
from cartwheel.operators.orders import customer_sales


def clv_historical(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buying customer: total_revenue, total_orders, avg_order_value
    (to cents) and customer_lifespan_days (last - first order)."""
    c = customer_sales(orders, items)
    return c.select(
        "customer_id",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        mean_amount(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        days_between(F.col("last_order_date"), F.col("first_order_date")).alias("customer_lifespan_days"),
    )


def clv_predicted(orders: DataFrame, items: DataFrame, years=1) -> DataFrame:
    """Forward annual value: revenue x 365 / max(lifespan, 1) x years.

    A customer whose orders all fall on one day gets 365 times their spend.
    Quotients are exact before the final rounding to cents.
    """
    c = customer_sales(orders, items)
    span = F.greatest(days_between(F.col("last_order_date"), F.col("first_order_date")), F.lit(1))
    return c.select(
        "customer_id",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        mean_amount(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        per_year(F.col("orders"), span).alias("purchase_freq_per_year"),
        per_year(F.col("revenue"), span, years=Decimal(str(years))).alias("predicted_annual_clv"),
    )


def clv_by_signup_cohort(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per signup month (NULL dates form one group): customers, buyers or not;
    cohort revenue and revenue per customer, to cents."""
    spend = customer_sales(orders, items).select("customer_id", "revenue")
    joined = customers.select("customer_id", "signup_date").join(spend, "customer_id", "left")
    grouped = joined.groupBy(month_start("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(NET_SUM).alias("_total"),
    )
    return grouped.select(
        "signup_month", "customers",
        F.round(F.col("_total"), 2).cast("decimal(38,2)").alias("cohort_total_revenue"),
        mean_amount(F.col("_total"), F.col("customers")).alias("avg_clv_per_customer"),
    )


def estimated_clv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buying customer: revenue grown by lifespan in years,
    total_revenue x (1 + lifespan / 365), unrounded."""
    c = customer_sales(orders, items)
    span = days_between(F.col("last_order_date"), F.col("first_order_date"))
    grown = rounded_ratio((as_amount(F.col("revenue")) * (span.cast("decimal(10,0)") + F.lit(Decimal(365)))),
                          F.lit(Decimal(365)), 12)
    return c.select(
        "customer_id",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        rounded_ratio(as_amount(F.col("revenue")), F.col("orders").cast("decimal(18,0)"), 12)
        .cast("double").alias("avg_order_value"),
        span.alias("customer_lifespan_days"),
        grown.cast("double").alias("estimated_clv"),
    )
