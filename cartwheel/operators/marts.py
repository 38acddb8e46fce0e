"""Gold marts built from the Silver models.

Revenue here is a sum of lines rounded to cents, and completed orders without
lines count (with revenue 0), unlike the analyses over sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import as_date, days_between
from cartwheel.functions.money import CENTS_SUM, mean_amount, per_year
from cartwheel.operators.rfm import score_rfm
from cartwheel.operators.staging import stg_customers, stg_order_items, stg_orders, stg_products


def fct_orders(orders: DataFrame, items: DataFrame, block: Column | None = None) -> DataFrame:
    """Every order, any status: Silver columns plus total_units, order_revenue
    (0 without lines) and order_total = order_revenue + shipping_cost.

    With ``block``, a named expression of order_id, the fact also has that column, and
    the orders of a block come in one partition, as a table stored in blocks needs them.
    """
    lines = stg_order_items(items).groupBy("order_id").agg(
        F.sum("quantity").cast("long").alias("_units"),
        F.sum("line_revenue").alias("_revenue"),
    )
    joined = (stg_orders(orders).join(lines, "order_id", "left") if block is None
              else _totals_by_block(stg_orders(orders), lines, block))
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(CENTS_SUM)
    return joined.select(
        *([] if block is None else joined.columns[:1]),
        "order_id", "customer_id", "order_date", "order_status", "payment_method", "shipping_cost",
        "is_completed",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("total_units"),
        revenue.alias("order_revenue"),
        (revenue + F.col("shipping_cost")).cast(CENTS_SUM).alias("order_total"),
    )


def _totals_by_block(orders: DataFrame, lines: DataFrame, block: Column) -> DataFrame:
    """``orders`` after their block, with the totals of their lines.

    A join moves rows by order, and storing them in blocks would move them again.
    Here both tables go to their block at once, and each order finds its totals there.
    """
    rows = (orders.withColumn("_is_order", F.lit(True))
            .unionByName(lines.filter(F.col("order_id").isNotNull()), allowMissingColumns=True).select(block, "*"))
    name = rows.columns[0]
    same_order = Window.partitionBy(name, "order_id")
    return rows.repartition(name).withColumns({
        c: F.max(c).over(same_order) for c in ("_units", "_revenue")}).filter("_is_order").drop("_is_order")


def completed_facts(fct: DataFrame) -> DataFrame:
    return fct.filter(F.col("order_status") == F.lit("completed"))


def _customer_order_stats(fct: DataFrame) -> DataFrame:
    return completed_facts(fct).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_revenue").cast(CENTS_SUM).alias("lifetime_revenue"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame, items: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer: Silver attributes plus completed-order count, first and
    last order date, lifetime revenue and days since the last order."""
    return dim_customers_from_fct(customers, fct_orders(orders, items), as_of)


def dim_customers_from_fct(customers: DataFrame, fct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``dim_customers`` from an already built order fact."""
    stats = _customer_order_stats(fct)
    joined = stg_customers(customers).join(stats, "customer_id", "left")
    return joined.select(
        "customer_id", "first_name", "last_name", "email", "country", "city", "signup_date",
        "customer_segment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        "first_order_date", "last_order_date",
        F.coalesce(F.col("lifetime_revenue"), F.lit(0)).cast(CENTS_SUM).alias("lifetime_revenue"),
        days_between(as_date(as_of), F.col("last_order_date")).alias("days_since_last_order"),
    )


def dim_products(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every product: Silver attributes plus units and revenue sold in
    completed orders (0 if unsold)."""
    done = stg_orders(orders).filter("is_completed").select("order_id")
    sold = stg_order_items(items).join(done, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("_units"),
        F.sum("line_revenue").alias("_revenue"),
    )
    joined = stg_products(products).join(sold, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "category", "sub_category", "unit_price", "unit_cost",
        "unit_margin",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(CENTS_SUM).alias("total_revenue"),
    )


def customer_rfm(fct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM scores over completed order facts (rounded lines, item-less orders
    count)."""
    return score_rfm(customer_rfm_values(fct, as_of))


def customer_rfm_values(fct: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The values that ``customer_rfm`` scores."""
    return completed_facts(fct).groupBy("customer_id").agg(
        days_between(as_date(as_of), F.max("order_date")).alias("recency_days"),
        F.count("order_id").alias("frequency"),
        F.sum("order_revenue").cast(CENTS_SUM).alias("monetary"),
    )


def customer_clv(fct: DataFrame) -> DataFrame:
    """Per customer over completed order facts: revenue, orders, average order,
    lifespan, yearly purchase frequency and estimated annual value."""
    stats = completed_facts(fct).groupBy("customer_id").agg(
        F.sum("order_revenue").cast(CENTS_SUM).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        days_between(F.max("order_date"), F.min("order_date")).alias("lifespan_days"),
    )
    span = F.greatest(F.col("lifespan_days"), F.lit(1))
    return stats.select(
        "customer_id", "total_revenue", "total_orders",
        mean_amount(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "lifespan_days",
        per_year(F.col("total_orders"), span).alias("purchase_freq_per_year"),
        per_year(F.col("total_revenue"), span).alias("estimated_annual_clv"),
    )
