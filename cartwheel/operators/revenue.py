"""Revenue KPIs over sales: completed orders joined to their lines, unrounded.

Aggregations run before joins to dimensions, so a product or account that
carries a large share of all lines is combined map-side and joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import as_date, month_start
from cartwheel.functions.money import (CENTS_SUM, NET_SUM, as_count, mean_amount, percent,
                                       rounded_ratio)
from cartwheel.functions.ranking import with_group_rank
from cartwheel.operators.orders import (completed_order_values, customer_sales, first_purchase_dates,
                                        product_sales, sales_orders)


def _cents(c) -> F.Column:
    return F.round(c, 2).cast(CENTS_SUM)


def headline_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: orders, customers, revenue, average order value and items per
    order over sales. No sales gives zero counts and NULL amounts."""
    s = sales_orders(orders, items)
    totals = s.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("order_value").cast(NET_SUM).alias("_revenue"),
        F.sum("units").alias("_units"),
    )
    return totals.select(
        "total_orders", "total_customers",
        _cents(F.col("_revenue")).alias("total_revenue"),
        mean_amount(F.col("_revenue"), F.col("total_orders")).alias("average_order_value"),
        rounded_ratio(as_count(F.col("_units")), as_count(F.col("total_orders")), 2)
        .alias("avg_items_per_order"),
    )


def revenue_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (NULL is a group): revenue to cents and units sold."""
    per_product = product_sales(orders, items).join(products.select("product_id", "category"),
                                                    "product_id", "inner")
    return per_product.groupBy("category").agg(
        _cents(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("long").alias("units_sold"),
    )


def revenue_by_country(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country (NULL is a group): revenue to cents and orders."""
    per_customer = customer_sales(orders, items).join(customers.select("customer_id", "country"),
                                                      "customer_id", "inner")
    return per_customer.groupBy("country").agg(
        _cents(F.sum("revenue")).alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
    )


def share_of_orders(orders: DataFrame, column: str) -> DataFrame:
    """Orders and percent of all orders per value of ``column`` (NULL a group).

    The total is a window over the grouped rows, one per distinct value.
    """
    counts = orders.groupBy(column).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(column, "orders", percent(F.col("orders"), total, 1).alias("pct_of_orders"))


def payment_mix(orders: DataFrame) -> DataFrame:
    return share_of_orders(orders, "payment_method")


def status_mix(orders: DataFrame) -> DataFrame:
    return share_of_orders(orders, "order_status")


def recent_daily_revenue(orders: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF,
                         days: int = 90) -> DataFrame:
    """Revenue per sales day dated on or after as_of - days (no upper bound)."""
    recent = completed_order_values(orders, items) \
        .filter(F.col("order_date") >= F.date_sub(as_date(as_of), days))
    return recent.groupBy("order_date").agg(_cents(F.sum("order_value")).alias("revenue"))


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Unrounded revenue per order date with sales."""
    return completed_order_values(orders, items).groupBy("order_date") \
        .agg(F.sum("order_value").cast(NET_SUM).alias("revenue"))


def running_revenue(orders: DataFrame, items: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue with a running total and a mean over the last ``rows``
    sales days (rows present, not calendar days).

    The windows run over one row per sales day, a set bounded by the calendar.
    """
    daily = daily_sales(orders, items)
    ordered = Window.orderBy("order_date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = ordered.rowsBetween(-(rows - 1), Window.currentRow)
    return daily.select(
        "order_date", "revenue",
        _cents(F.sum("revenue").over(running)).alias("running_total_revenue"),
        mean_amount(F.sum("revenue").over(trailing), F.count("revenue").over(trailing))
        .alias("revenue_7d_moving_avg"),
    )


def country_spend_rank(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank buying customers by total spend within their country, with the
    share of the country's customers who spent less.

    Ranks come from cluster-wide positions, so the biggest country is not
    ranked in a single task.
    """
    spend = customer_sales(orders, items).select("customer_id", F.col("revenue").alias("total_spend"))
    spend = spend.join(customers.select("customer_id", F.col("country").alias("customer_country")),
                       "customer_id", "inner")
    ranked = with_group_rank(spend, ["customer_country"], "total_spend", "customer_id",
                             rank_name="rank_in_country", smaller_name="_smaller", size_name="_size")
    pct = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        rounded_ratio(as_count(F.col("_smaller")), as_count(F.col("_size") - 1), 3).cast("double"))
    return ranked.select("customer_id", "customer_country", "total_spend", "rank_in_country",
                         pct.alias("percentile_in_country"))


def top_products_per_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                              n: int = 3) -> DataFrame:
    """Products whose revenue has dense rank <= n in their category; ties kept.

    A rank filter right over the window lets Spark keep only the top rows of
    each category in every task before the shuffle (a partial group limit).
    """
    per_product = product_sales(orders, items).join(
        products.select("product_id", "product_name", "category"), "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_first())
    ranked = per_product.select("category", "product_id", "product_name", "revenue",
                                F.dense_rank().over(w).alias("category_rank"))
    return ranked.filter(F.col("category_rank") <= n) \
        .select("category", "product_id", "product_name", "revenue",
                F.col("category_rank").cast("int").alias("category_rank"))


def new_vs_returning_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue of orders placed on the customer's first completed
    purchase day ('New') versus later orders ('Returning')."""
    per_day = completed_order_values(orders, items).groupBy("customer_id", "order_date") \
        .agg(F.sum("order_value").cast(NET_SUM).alias("value"))
    typed = per_day.join(first_purchase_dates(orders), "customer_id", "inner").select(
        month_start("order_date").alias("month"),
        F.when(F.col("order_date") == F.col("first_order_date"), "New").otherwise("Returning")
        .alias("customer_type"),
        "value",
    )
    return typed.groupBy("month", "customer_type").agg(_cents(F.sum("value")).alias("revenue"))
