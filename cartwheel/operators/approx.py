"""Cheap approximate aggregates for long order histories.

Both use mergeable sketches (HyperLogLog++ and a quantile summary), so they
aggregate partially on every task and shuffle only sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start
from cartwheel.operators.orders import completed_order_values, completed_orders


def monthly_active_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with completed orders per month.

    ``rsd`` is the sketch's relative standard deviation; at 0.01 an estimate
    off by 5 % is a five-sigma event, and small months are counted exactly.
    """
    return completed_orders(orders).groupBy(month_start("order_date").alias("month")) \
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers"))


def order_value_quantiles_approx(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact count of completed order values and approximate 50th,
    90th and 99th percentiles. Each estimate is an actual order value whose
    rank is within n / accuracy of the exact rank."""
    values = completed_order_values(orders, items).filter(F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    per_month = values.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_month.select("month", "orders",
                            *[F.col("_q")[i].cast("decimal(38,6)").alias(n)
                              for i, n in enumerate(("p50", "p90", "p99"))])
