"""Time between consecutive completed orders, per customer segment.

The gaps behind the churn thresholds (45 and 90 days) are summarised from the
data: count, mean, median, 90th percentile and the share of gaps longer than
each threshold. Gaps are first counted per (customer, gap length), so an
account with a large share of all orders joins to its segment as a few rows.
Percentiles are exact: a cumulative count over the histogram of gap lengths,
which has at most one row per day of history in each segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import as_count, percent, rounded_ratio
from cartwheel.operators.orders import order_sequence


def gap_histogram(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer_segment, gap_days): number of gaps of that length."""
    gaps = order_sequence(orders).filter(F.col("days_since_previous_order").isNotNull())
    per_customer = gaps.groupBy("customer_id", F.col("days_since_previous_order").alias("gap_days")) \
        .agg(F.count(F.lit(1)).alias("gaps"))
    joined = per_customer.join(customers.select("customer_id", "customer_segment"), "customer_id", "left")
    return joined.groupBy("customer_segment", "gap_days").agg(F.sum("gaps").cast("long").alias("gaps"))


def customer_order_gaps(orders: DataFrame, customers: DataFrame, at_risk_days: int = 45,
                        churn_days: int = 90) -> DataFrame:
    """Per customer segment (NULL and unknown customers form the NULL group):
    gaps, avg_gap_days (exact, to cents of a day), median_gap_days and
    p90_gap_days (the smallest gap whose cumulative count reaches ceil(q x n)),
    and the percent of gaps longer than ``at_risk_days`` and ``churn_days``."""
    hist = gap_histogram(orders, customers)
    w = Window.partitionBy("customer_segment")
    running = Window.partitionBy("customer_segment").orderBy("gap_days") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.select("customer_segment", "gap_days", "gaps",
                    F.sum("gaps").over(running).alias("_cum"),
                    F.sum("gaps").over(w).alias("_n"))

    def quantile(q: float, name: str):
        target = F.ceil(F.col("_n") * F.lit(q))
        return F.min(F.when(F.col("_cum") >= target, F.col("gap_days"))).alias(name)

    per_segment = h.groupBy("customer_segment").agg(
        F.first("_n").alias("gaps"),
        F.sum(F.col("gaps") * F.col("gap_days")).alias("_total_days"),
        quantile(0.5, "median_gap_days"),
        quantile(0.9, "p90_gap_days"),
        F.sum(F.when(F.col("gap_days") > at_risk_days, F.col("gaps")).otherwise(0)).alias("_over_risk"),
        F.sum(F.when(F.col("gap_days") > churn_days, F.col("gaps")).otherwise(0)).alias("_over_churn"),
    )
    return per_segment.select(
        "customer_segment", F.col("gaps").cast("long").alias("gaps"),
        rounded_ratio(as_count(F.col("_total_days")), as_count(F.col("gaps")), 2).alias("avg_gap_days"),
        F.col("median_gap_days").cast("int").alias("median_gap_days"),
        F.col("p90_gap_days").cast("int").alias("p90_gap_days"),
        percent(F.col("_over_risk"), F.col("gaps"), 1).alias("pct_over_at_risk_days"),
        percent(F.col("_over_churn"), F.col("gaps"), 1).alias("pct_over_churn_days"),
    )
