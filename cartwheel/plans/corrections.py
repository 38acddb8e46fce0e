"""Merging late, new and changed orders into the stored tables.

The daily load only appends orders dated after the latest stored one. Orders
that were entered late, and statuses that changed since, come in here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint
from cartwheel.functions.parsing import trimmed
from cartwheel.operators import marts
from cartwheel.operators.extracts import ITEM_NAMES, ORDER_NAMES, classify_items, classify_orders
from cartwheel.plans.loading import appended, stage_quarantine
from cartwheel.plans.store import Files, Store, block_of
from cartwheel.sources.feeds import assign_item_ids


def _single_versions(classified: DataFrame) -> DataFrame:
    """Loadable orders with their status cleaned; the rows of an order_id that
    comes with different values get the reason 'conflicting_versions'."""
    clean = classified.withColumn("order_status", F.lower(trimmed(F.col("order_status"))))
    versions = (clean.filter(F.col("reason").isNull()).select(*ORDER_NAMES).distinct()
                .groupBy("order_id").count().filter(F.col("count") > 1).select("order_id", F.lit(True).alias("_conflict")))
    return clean.join(versions, "order_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_conflict"), "conflicting_versions"))).drop("_conflict")


def _new_lines(lines: DataFrame, merged: DataFrame, stored: DataFrame, near: DataFrame) -> DataFrame:
    """Feed lines of merged orders without stored lines, each with an id of its own.

    An id that a stored line has, or another of these lines, is replaced.
    ``near`` holds the stored lines of the merged orders, ``stored`` all.
    """
    lines = (lines.select(*ITEM_NAMES).distinct().join(merged.select("order_id"), "order_id", "left_semi")
             .join(near.select("order_id"), "order_id", "left_anti"))
    given = lines.filter(F.col("order_item_id").isNotNull())
    taken = stored.join(given, "order_item_id", "left_semi").select("order_item_id", F.lit(True).alias("_taken"))
    same_id = Window.partitionBy("order_item_id").orderBy(*ITEM_NAMES[1:])
    given = given.withColumn("_place", F.row_number().over(same_id)).join(taken, "order_item_id", "left")
    free = F.when((F.col("_place") == 1) & F.col("_taken").isNull(), F.col("order_item_id"))
    given = given.withColumn("order_item_id", free).select(*ITEM_NAMES)
    missing = lines.filter(F.col("order_item_id").isNull()).select(*ITEM_NAMES)
    return assign_item_ids(checkpoint(given.unionByName(missing)), stored)


def merge_corrections(store: Store, order_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Publish what ``stage_corrections`` writes and return its report."""
    staged, report = stage_corrections(store, order_feed, item_feed)
    store.publish(staged)
    return report


def stage_corrections(store: Store, order_feed: DataFrame,
                      item_feed: DataFrame) -> tuple[dict[str, Files], DataFrame]:
    """Merge a raw extract into ``shop_orders`` and ``order_items``, whatever its dates.

    A stored order takes all values of the extract, nulls included; an unknown
    one is added. A merged order without stored lines gets those of the extract,
    while stored lines stay. Statuses are stored in lower case without white
    space around them. Rows that can't be loaded, and all rows of an order that
    comes with different values, go to the quarantine tables with their reason.

    Only blocks of the order table that hold changed orders are rewritten; new
    orders and lines are added beside them. A merge that stops before the files
    are published can simply run again.

    Returns the changed tables and a report with a row per order that was added, changed or given lines:
    ``change`` ('changed' if it was stored, else 'late' if dated no later than
    the latest stored order, else 'new'), its totals after the merge and its
    ``previous_status``. Merging the same extract again returns no row.
    """
    tables = store.tables()
    orders, items = store.open(tables["shop_orders"]), store.open(tables["order_items"])
    latest = orders.agg(F.max("order_date")).first()[0]
    order_rows = checkpoint(_single_versions(classify_orders(order_feed, store.read("customers"))))
    item_rows = checkpoint(classify_items(
        item_feed, store.read("products"),
        orders.select("order_id").unionByName(order_rows.filter(
            F.col("reason").isNull() | (F.col("reason") == "conflicting_versions")).select("order_id"))))
    changed = stage_quarantine(store, order_rows, "order_feed") | stage_quarantine(store, item_rows, "item_feed")
    merged = order_rows.filter(F.col("reason").isNull()).select(*ORDER_NAMES).distinct()

    def near(name: str) -> DataFrame:
        return store.open(tables[name].split(touched)[0]).join(merged.select("order_id"), "order_id", "left_semi")

    touched = [row[0] for row in merged.select(block_of(F.col("order_id"))).distinct().collect()]
    before = near("shop_orders").select("order_id", F.struct(*ORDER_NAMES).alias("_before"))
    near_lines = near("order_items")
    lines = checkpoint(_new_lines(item_rows.filter(F.col("reason").isNull()), merged, items, near_lines))
    given = lines.select("order_id").distinct().withColumn("_given", F.lit(True))
    compared = checkpoint(merged.join(before, "order_id", "left").join(given, "order_id", "left")
                          .withColumn("_differs", ~F.struct(*ORDER_NAMES).eqNullSafe(F.col("_before")))
                          .filter(F.col("_differs") | F.col("_given")))

    facts = marts.fct_orders(compared, near_lines.unionByName(lines))
    change = (F.when(F.col("_before").isNotNull(), "changed")
              .when(F.col("order_date") <= F.lit(latest), "late").otherwise("new"))
    report = checkpoint(
        compared.select("order_id", change.alias("change"), F.col("_before.order_status").alias("previous_status"))
        .join(facts, "order_id")
        .select("order_id", "change", "order_date", "order_status", "previous_status", "total_units", "order_revenue"))

    if not lines.isEmpty():
        changed["order_items"] = appended(store, "order_items", store.stage("order_items", lines))
    changed["shop_orders"] = _with_orders(store, tables["shop_orders"], compared.filter("_differs"))
    return changed, report


def _with_orders(store: Store, files: Files, rows: DataFrame) -> Files:
    """The order table with ``rows`` added or put in the place of stored ones."""
    replaced = rows.filter(F.col("_before").isNotNull())
    blocks = [row[0] for row in replaced.select(block_of(F.col("order_id"))).distinct().collect()]
    old, untouched = files.split(blocks)
    kept = store.open(old).join(replaced.select("order_id"), "order_id", "left_anti")
    content = kept.unionByName(rows.select(*ORDER_NAMES))
    return files if content.isEmpty() else untouched.plus(store.stage("shop_orders", content))
