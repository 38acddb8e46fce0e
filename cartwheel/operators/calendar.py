"""The calendar dimension: one row per day with English month and day names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month and day names, independent of the session's locale.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _name(names, one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based_index)


def calendar_rows(days: DataFrame, column: str = "date_key") -> DataFrame:
    """Calendar attributes for a column of dates."""
    d = F.col(column)
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        _name(MONTH_NAMES, F.month(d)).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        _name(DAY_NAMES, dow).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )


def calendar_dim(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    span = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("date_key"))
    return calendar_rows(span)


def calendar_dim_for(orders: DataFrame) -> DataFrame:
    """Calendar over the span of stored order dates, with no gaps.

    The span is one row of min and max; the exploded days are bounded by the
    calendar, not by the number of orders.
    """
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return calendar_rows(days)
