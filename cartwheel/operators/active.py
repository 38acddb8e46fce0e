"""Exact numbers of different buyers over any period.

Different buyers can't be added up over days. The days on which each customer
bought are stored once, and every period is counted from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.orders import completed_orders


def daily_buyers(orders: DataFrame) -> DataFrame:
    """The different customers with a completed order on each ``order_date``."""
    return completed_orders(orders).select("order_date", "customer_id").distinct()


def buyers_between(daily: DataFrame, first, last) -> int:
    """Different buyers from ``first`` to ``last``, both included."""
    return daily.filter(F.col("order_date").between(first, last)).select("customer_id").distinct().count()


def rolling_active_customers(daily: DataFrame, windows: Sequence[int] = (7, 30, 90, 365)) -> DataFrame:
    """Different buyers in the last ``window_days`` days of every calendar day.

    A purchase keeps its customer in a window for so many days, or until the
    next purchase takes over. So each day of purchase adds one customer on that
    day and takes them out again later, and sums over the calendar give exact
    counts. Purchases are first counted by day and distance to the next one,
    which leaves a table bounded by the calendar.
    """
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    spells = daily.select("order_date", following.alias("_next")).groupBy("order_date", "_next").count()
    window = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    spells = spells.select("*", window)
    end = F.least("_next", F.date_add("order_date", F.col("window_days")))
    moves = spells.select("window_days", F.explode(F.array(
        F.struct(F.col("order_date").alias("day"), F.col("count").alias("n")),
        F.struct(end.alias("day"), (-F.col("count")).alias("n")))).alias("m")) \
        .groupBy("window_days", F.col("m.day").alias("as_of_date")).agg(F.sum("m.n").alias("_change"))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("as_of_date")).select("as_of_date", window)
    total = F.sum(F.coalesce("_change", F.lit(0))).over(Window.partitionBy("window_days").orderBy("as_of_date"))
    return days.join(moves, ["as_of_date", "window_days"], "left").select(
        "as_of_date", "window_days", total.alias("active_customers"))
