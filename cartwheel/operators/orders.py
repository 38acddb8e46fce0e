"""Order-level building blocks shared by the analyses.

Two revenue definitions coexist on purpose. The analyses and reports sum
unrounded line nets ("sales": completed orders joined to their lines). The Gold
marts sum lines rounded to cents and keep completed orders without lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import days_between
from cartwheel.functions.money import NET_SUM, net_amount


def is_completed(status: str = "order_status") -> Column:
    """True for status exactly 'completed' (case and spaces count)."""
    return F.col(status) == F.lit("completed")


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_completed())


def order_lines(items: DataFrame) -> DataFrame:
    """Per order_id: order_value (sum of nets, NULL nets skipped), units, lines.

    Aggregating lines before any join keeps the join one row per order; the
    partial aggregation runs map-side.
    """
    return items.groupBy("order_id").agg(
        F.sum(net_amount()).cast(NET_SUM).alias("order_value"),
        F.sum("quantity").cast("long").alias("units"),
    )


def sales_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Completed orders that have lines: customer_id, order_id, order_date,
    order_value and units."""
    done = completed_orders(orders).select("customer_id", "order_id", "order_date")
    return done.join(order_lines(items), "order_id", "inner") \
        .select("customer_id", "order_id", "order_date", "order_value", "units")


def completed_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Value of every completed order that has at least one line."""
    return sales_orders(orders, items).select("customer_id", "order_id", "order_date", "order_value")


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of completed orders (a semi-join: order columns are not carried)."""
    done = completed_orders(orders).select("order_id")
    return items.join(done, "order_id", "left_semi")


def product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product_id over lines of completed orders: revenue (unrounded net
    sum) and units. Hot products are combined map-side before the shuffle."""
    return sales_lines(orders, items).groupBy("product_id").agg(
        F.sum(net_amount()).cast(NET_SUM).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


def customer_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer over completed orders with lines: revenue, orders, first
    and last order date."""
    return completed_order_values(orders, items).groupBy("customer_id").agg(
        F.sum("order_value").cast(NET_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def first_purchase_dates(orders: DataFrame) -> DataFrame:
    """Earliest completed order date per customer; lines are not required."""
    return completed_orders(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's completed orders by date, then id, with the gap
    in days to the previous one.

    Orders are numbered within each customer and day, and a table with one row
    per customer and day gives the orders before it. An account that holds a
    large share of all orders is thus spread over its days.
    """
    done = completed_orders(orders).select("customer_id", "order_id", "order_date")
    days = Window.partitionBy("customer_id").orderBy("order_date")
    by_day = done.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders")).select(
        "customer_id", "order_date", F.lag("order_date").over(days).alias("_day_before"),
        (F.sum("_orders").over(days) - F.col("_orders")).alias("_earlier"))
    of_day = F.row_number().over(Window.partitionBy("customer_id", "order_date").orderBy("order_id"))
    seq = (done.withColumn("_of_day", of_day).join(by_day, ["customer_id", "order_date"])
           .withColumn("prev_order_date", F.when(F.col("_of_day") == 1, F.col("_day_before"))
                       .otherwise(F.col("order_date"))))
    return seq.select(
        "customer_id", "order_id", "order_date",
        (F.col("_earlier") + F.col("_of_day")).cast("int").alias("order_sequence"),
        F.col("prev_order_date").alias("previous_order_date"),
        days_between(F.col("order_date"), F.col("prev_order_date")).alias("days_since_previous_order"),
    )
