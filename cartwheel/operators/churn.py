"""Churn indicators: status from recency, problem-order share, and the
month-over-month change in active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import as_date, days_between, month_start
from cartwheel.functions.money import as_count, percent, rounded_ratio
from cartwheel.operators.orders import completed_orders


def churn_label(days: F.Column, at_risk_days: int, churn_days: int) -> F.Column:
    """'Never Purchased' without a purchase; 'Churned' above churn_days;
    'At Risk' above at_risk_days; else 'Active'. Bounds are strict."""
    return (F.when(days.isNull(), "Never Purchased")
            .when(days > churn_days, "Churned")
            .when(days > at_risk_days, "At Risk")
            .otherwise("Active"))


def churn_status(customers: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF,
                 at_risk_days: int = 45, churn_days: int = 90) -> DataFrame:
    """Every customer with their last completed order, days since it, count of
    completed orders and churn status."""
    last = completed_orders(orders).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("_orders"),
    )
    joined = customers.select("customer_id", "customer_segment").join(last, "customer_id", "left")
    days = days_between(as_date(as_of), F.col("last_order_date"))
    return joined.select(
        "customer_id", "customer_segment", "last_order_date",
        days.alias("days_since_last_order"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        churn_label(days, at_risk_days, churn_days).alias("churn_status"),
    )


def problem_order_rate(orders: DataFrame) -> DataFrame:
    """Per customer with a cancelled or returned order: completed orders,
    problem orders and their share of all the customer's orders."""
    status = F.col("order_status")
    per_customer = orders.groupBy("customer_id").agg(
        F.count_if(status == "completed").alias("completed_orders"),
        F.count_if(status.isin("cancelled", "returned")).alias("problem_orders"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per_customer.filter(F.col("problem_orders") > 0).select(
        "customer_id", "completed_orders", "problem_orders",
        percent(F.col("problem_orders"), F.col("_all"), 1).alias("problem_order_pct"),
    )


def monthly_active(orders: DataFrame) -> DataFrame:
    """Exact distinct customers with completed orders per month."""
    return completed_orders(orders).groupBy(month_start("order_date").alias("month")) \
        .agg(F.count_distinct("customer_id").alias("active_customers"))


def monthly_active_change(orders: DataFrame) -> DataFrame:
    """Active customers per month with the previous active month's count, the
    change and the change in percent. The window spans one row per month."""
    act = monthly_active(orders)
    prev = F.lag("active_customers").over(Window.orderBy("month"))
    out = act.select("month", "active_customers", prev.alias("prev_month_active"))
    change = F.col("active_customers") - F.col("prev_month_active")
    return out.select(
        "month", "active_customers", "prev_month_active",
        change.alias("net_change"),
        rounded_ratio(change.cast("decimal(20,0)") * F.lit(100), as_count(F.col("prev_month_active")), 1)
        .cast("double").alias("pct_change"),
    )
