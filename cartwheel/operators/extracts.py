"""Audits of the raw order and line extracts before they are loaded.

The extracts are small next to the stored tables, so every lookup first
reduces the stored table to the keys the extract mentions (a semi-join whose
small side Spark can broadcast) and only then joins the extract to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import days_between
from cartwheel.sources.feeds import ITEM_FIELDS, ORDER_FIELDS, PARSES, RAW, typed_items, typed_orders

ORDER_NAMES = [n for n, _ in ORDER_FIELDS]
ITEM_NAMES = [n for n, _ in ITEM_FIELDS]


def known_keys(df: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` matches some ``parent.key``."""
    wanted = df.select(F.col(column).alias("_cw_k")).filter(F.col("_cw_k").isNotNull()).distinct()
    found = parent.select(F.col(key).alias("_cw_k")).join(wanted, "_cw_k", "left_semi").distinct() \
        .withColumn(flag, F.lit(True))
    out = df.join(found, df[column] == found["_cw_k"], "left").drop("_cw_k")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _any_null(names) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNull()
    return cond


def classify_orders(order_feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed order rows with ``reason``: the first reason the row cannot be
    loaded (unparseable, missing_value, unknown_customer), NULL if it can."""
    typed = known_keys(typed_orders(order_feed), "customer_id", customers, "customer_id", "_cust")
    reason = (F.when(~F.col(PARSES), "unparseable")
              .when(_any_null(["order_id", "customer_id", "order_date"]), "missing_value")
              .when(~F.col("_cust"), "unknown_customer"))
    return typed.withColumn("reason", reason).drop("_cust")


def classify_items(item_feed: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Typed line rows with ``reason``: unparseable, missing_value,
    bad_quantity, unknown_product or unknown_order (order not in ``orders``),
    NULL if the line can be loaded."""
    typed = known_keys(typed_items(item_feed), "product_id", products, "product_id", "_prod")
    typed = known_keys(typed, "order_id", orders, "order_id", "_order")
    reason = (F.when(~F.col(PARSES), "unparseable")
              .when(_any_null(["order_id", "product_id", "quantity", "unit_price"]), "missing_value")
              .when(F.col("quantity") <= 0, "bad_quantity")
              .when(~F.col("_prod"), "unknown_product")
              .when(~F.col("_order"), "unknown_order"))
    return typed.withColumn("reason", reason).drop("_prod", "_order")


def feed_quarantine(order_feed: DataFrame, item_feed: DataFrame, customers: DataFrame,
                    products: DataFrame, orders: DataFrame) -> DataFrame:
    """Every raw order and line row that cannot be loaded, with the first
    reason. A line's order may be stored or arrive in a passing feed row."""
    order_rows = classify_orders(order_feed, customers)
    passing = order_rows.filter(F.col("reason").isNull()).select("order_id")
    known_orders = orders.select("order_id").unionByName(passing)
    item_rows = classify_items(item_feed, products, known_orders)
    out = [order_rows.filter(F.col("reason").isNotNull())
           .select(F.lit("order_feed").alias("source"), F.col(RAW).alias("fields"), "reason"),
           item_rows.filter(F.col("reason").isNotNull())
           .select(F.lit("item_feed").alias("source"), F.col(RAW).alias("fields"), "reason")]
    return out[0].unionByName(out[1])


def late_order_audit(order_feed: DataFrame, item_feed: DataFrame, orders: DataFrame) -> DataFrame:
    """New orders in the extract dated on or before the stored high-water
    mark (a mark-based load would drop them) and the lines they would orphan."""
    mark = orders.agg(F.max("order_date")).scalar()
    feed = typed_orders(order_feed).filter(F.col(PARSES) & F.col("order_date").isNotNull()
                                           & F.col("order_id").isNotNull())
    late = feed.filter(F.col("order_date") <= mark)
    late = known_keys(late, "order_id", orders, "order_id", "_stored").filter(~F.col("_stored"))
    per_order = late.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    lines = typed_items(item_feed).filter(F.col(PARSES)).select(*ITEM_NAMES).distinct() \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = per_order.join(lines, "order_id", "left")
    return joined.select("order_id", "order_date",
                         days_between(mark, F.col("order_date")).alias("days_late"),
                         F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def _as_text(c: Column) -> Column:
    return c.cast("string")


def resent_order_changes(order_feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders sent again with values that differ from the stored row: one row
    per differing column with both values as text (NULL equals NULL)."""
    feed = typed_orders(order_feed).filter(F.col(PARSES)).select(*ORDER_NAMES).distinct()
    wanted = feed.select("order_id").distinct()
    stored = orders.join(wanted, "order_id", "left_semi").select(
        "order_id", *[F.col(c).alias(f"_s_{c}") for c in ORDER_NAMES[1:]])
    joined = feed.join(stored, "order_id", "inner")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               _as_text(F.col(f"_s_{c}")).alias("stored_value"),
                               _as_text(F.col(c)).alias("feed_value"),
                               F.col(c).eqNullSafe(F.col(f"_s_{c}")).alias("same"))
                      for c in ORDER_NAMES[1:]])
    exploded = joined.select("order_id", F.explode(pairs).alias("d"))
    return exploded.filter(~F.col("d.same")).select(
        "order_id", "d.column_name", "d.stored_value", "d.feed_value")
