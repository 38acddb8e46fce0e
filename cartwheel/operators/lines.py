"""Order lines with all attributes, and what customers buy first and last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue, net_amount
from cartwheel.operators.orders import completed_orders


def fct_order_lines(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order, customer and product attributes,
    revenue, cost and profit. Unknown orders, customers and products give NULLs.

    Customers are joined to orders, not to the more numerous lines.
    """
    orders = orders.select("order_id", "customer_id", "order_date", "order_status").join(
        customers.select("customer_id", "country", "customer_segment"), "customer_id", "left")
    lines = items.withColumn("line_revenue", line_revenue().cast("decimal(24,2)")).join(orders, "order_id", "left").join(
        products.select("product_id", "category", "sub_category", "unit_cost"), "product_id", "left")
    cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(24,2)")
    return lines.select(
        "order_item_id", "order_id", "product_id", "customer_id", "order_date", "order_status", "country",
        "customer_segment", "category", "sub_category", "quantity", "line_revenue", cost.alias("line_cost"),
        (F.col("line_revenue") - cost).cast("decimal(24,2)").alias("line_profit"))


def category_migration(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Customers by the main category of their first and latest completed order.

    An order's main category is the one with the highest net revenue; a missing
    discount counts as none. Ties go to the first by name, NULL last.
    """
    done = completed_orders(orders).select("customer_id", "order_id", "order_date")
    net = net_amount(discount_pct=F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")))
    revenue = (items.select("order_id", "product_id", net.alias("_net")).join(done.select("order_id"), "order_id", "left_semi")
               .join(products.select("product_id", "category"), "product_id", "left")
               .groupBy("order_id", "category").agg(F.sum("_net").alias("_revenue")))
    main = revenue.groupBy("order_id").agg(
        F.min(F.struct(-F.col("_revenue"), F.col("category").isNull(), "category")).alias("_main"))
    dated = done.join(main, "order_id").select(
        "customer_id", F.struct("order_date", "order_id", F.col("_main.category").alias("category")).alias("_order"))
    per_customer = dated.groupBy("customer_id").agg(
        F.min("_order").alias("_first"), F.max("_order").alias("_latest"), F.count(F.lit(1)).alias("_orders"))
    return per_customer.groupBy(F.col("_first.category").alias("first_category"),
                                F.col("_latest.category").alias("latest_category")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") > 1).alias("repeat_customers"))
