"""First-purchase cohorts: activity, retention and the retention matrix.

A customer's cohort is the month of their first completed order. Orders are
first reduced to distinct (customer, month) pairs, so each customer has at most
one row per month of history and the per-customer window below stays small
however many orders an account holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start, months_between_starts
from cartwheel.functions.money import percent
from cartwheel.operators.orders import completed_orders


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) of completed orders, with the
    customer's cohort_month."""
    months = completed_orders(orders).select("customer_id", month_start("order_date").alias("order_month")) \
        .distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return months.select("customer_id", "order_month", first.alias("cohort_month"))


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Distinct active customers per cohort month and order month."""
    active = customer_months(orders).groupBy("cohort_month", "order_month") \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    return active.select("cohort_month", "order_month",
                         months_between_starts(F.col("order_month"), F.col("cohort_month")).alias("month_index"),
                         "active_customers")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per cohort and month index: cohort size, retained customers and the
    retained share in percent (index 0 is always 100.0)."""
    act = cohort_activity(orders)
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return act.select(
        "cohort_month", "month_index", size.alias("cohort_size"),
        F.col("active_customers").alias("retained_customers"),
    ).withColumn("retention_pct", percent(F.col("retained_customers"), F.col("cohort_size"), 1))


def retention_matrix(retention: DataFrame, max_index: int = 12) -> DataFrame:
    """One row per cohort, columns m0..m<max_index> of retention_pct; NULL
    where the cohort had no activity that month."""
    indexes = list(range(max_index + 1))
    wide = retention.filter(F.col("month_index") <= max_index) \
        .groupBy("cohort_month").pivot("month_index", indexes).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(i)).cast("double").alias(f"m{i}") for i in indexes])


def repeat_purchase_rate(orders: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per first-purchase cohort month: cohort size and the percent of its
    customers whose second completed order came within each window of days
    after the first (same-day second orders count as 0 days). A window that
    has not passed for the whole cohort by the latest order date is NULL.

    Orders are counted per customer and day first, so an account with a large
    share of all orders is combined map-side.
    """
    done = completed_orders(orders)
    by_day = done.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders"))
    days = Window.partitionBy("customer_id").orderBy("order_date")
    per_customer = (by_day.withColumns({"_day": F.row_number().over(days), "_next": F.lead("order_date").over(days)})
                    .filter(F.col("_day") == 1)
                    .select(month_start(F.col("order_date")).alias("cohort_month"),
                            F.when(F.col("_orders") > 1, 0).otherwise(F.datediff("_next", "order_date")).alias("_gap")))
    latest = done.agg(F.max("order_date")).scalar()
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    aggs += [F.count_if(F.col("_gap") <= w).alias(f"_within_{w}") for w in windows]
    per_cohort = per_customer.groupBy("cohort_month").agg(*aggs)
    return per_cohort.select("cohort_month", "cohort_size",
                             *[F.when(F.date_add(F.last_day("cohort_month"), w) <= latest,
                                      percent(F.col(f"_within_{w}"), F.col("cohort_size"), 1)).alias(f"pct_repeat_{w}d")
                               for w in windows])
