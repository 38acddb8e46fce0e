"""Accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import CENTS_SUM


def customer_deduplication(dim_customers: DataFrame) -> DataFrame:
    """One row per person from the customer dimension, with joint history.

    Accounts with the same cleaned email belong together. An account without an
    email, or with an empty one, is a person of its own.
    """
    email = F.when(F.col("email") != "", F.col("email"))
    alone = F.when(email.isNull(), F.col("customer_id"))
    return dim_customers.groupBy(email.alias("_email"), alone.alias("_alone")).agg(
        F.min("customer_id").alias("person_id"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.sum("total_orders").alias("total_orders"), F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("lifetime_revenue").cast(CENTS_SUM).alias("lifetime_revenue")).drop("_email", "_alone")
