"""What the order history said at past dates.

Each month's orders are summed up once per customer. A customer's totals then
hold for every month start until their next month with orders, so all snapshots
come from one pass over the orders instead of one job for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import as_date, days_between, month_start
from cartwheel.functions.money import CENTS_SUM
from cartwheel.operators.churn import churn_label
from cartwheel.operators.rfm import score_rfm

OUTLOOK_DAYS = 90


def buyer_totals(fct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals of every buyer at each month start, from the order fact.

    Snapshots are the first days of all months after the first completed order,
    up to ``as_of``. A customer appears from the month after their first
    completed order on, with ``recency_days``, ``frequency``, ``monetary`` and
    ``problem_orders`` of the orders dated before the snapshot.
    """
    done, status = F.col("order_status") == "completed", F.col("order_status")
    months = fct.filter(status.isin("completed", "cancelled", "returned")).groupBy(
        "customer_id", month_start("order_date").alias("month")).agg(
        F.count_if(done).alias("orders"), F.max(F.when(done, F.col("order_date"))).alias("last_order"),
        F.sum(F.when(done, F.col("order_revenue"))).alias("revenue"),
        F.count_if(status.isin("cancelled", "returned")).alias("problems"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = months.select(
        "customer_id", F.add_months("month", 1).alias("_from"),
        F.coalesce(F.lead("month").over(in_order), month_start(as_date(as_of))).alias("_to"),
        F.max("last_order").over(so_far).alias("last_order"), F.sum("orders").over(so_far).alias("frequency"),
        F.sum("revenue").over(so_far).cast(CENTS_SUM).alias("monetary"),
        F.sum("problems").over(so_far).alias("problem_orders"))
    last = F.least("_to", month_start(as_date(as_of)))
    return (totals.filter((F.col("frequency") > 0) & (F.col("_from") <= last))
            .withColumn("snapshot_date", F.explode(F.sequence("_from", last, F.expr("interval 1 month"))))
            .select("snapshot_date", "customer_id",
                    days_between(F.col("snapshot_date"), F.col("last_order")).alias("recency_days"),
                    "frequency", "monetary", "problem_orders"))


def customer_snapshots(fct: DataFrame, as_of=DEFAULT_AS_OF, at_risk_days: int = 45,
                       churn_days: int = 90) -> DataFrame:
    """``buyer_totals`` with the churn status at the snapshot and the number of
    completed orders in the 90 days from it on (NULL if they aren't over yet)."""
    day = F.col("order_date")
    first = F.add_months(month_start(F.date_sub(day, OUTLOOK_DAYS)), 1)
    ahead = (fct.filter(F.col("order_status") == "completed").groupBy("customer_id", "order_date").count()
             .withColumn("snapshot_date", F.explode(F.sequence(first, month_start(day), F.expr("interval 1 month"))))
             .groupBy("snapshot_date", "customer_id").agg(F.sum("count").alias("_ahead")))
    over = F.date_add("snapshot_date", OUTLOOK_DAYS) <= as_date(as_of)
    return buyer_totals(fct, as_of).join(ahead, ["snapshot_date", "customer_id"], "left").select(
        "snapshot_date", "customer_id", "recency_days", "frequency", "monetary", "problem_orders",
        churn_label(F.col("recency_days"), at_risk_days, churn_days).alias("churn_status"),
        F.when(over, F.coalesce("_ahead", F.lit(0))).alias("next_90_days"))


def rfm_segment_migration(fct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per RFM segment at each month start and the month before.

    ``from_segment`` is NULL for customers who had no completed order then. At
    each snapshot as many customers come from a segment as went to it before.
    """
    scored = score_rfm(buyer_totals(fct, as_of), "snapshot_date")
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    return (scored.select("snapshot_date", before.alias("from_segment"), F.col("rfm_segment").alias("to_segment"))
            .groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))
