"""Loading raw extracts and full extracts into the stored (Bronze) tables.

All loads validate before they write, and publish what they wrote in one step
(see ``plans.store``). A rejected load leaves the table untouched, a stopped
one too. Appends are idempotent by the data itself: orders append only above
the stored date high-water mark, lines only for orders that have no stored
lines, so running a load again appends nothing twice. Rows that can't be loaded
are published with their reason in the same step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.lineage import checkpoint
from cartwheel.operators.extracts import ITEM_NAMES, ORDER_NAMES, classify_items, classify_orders
from cartwheel.plans.store import Files, Store
from cartwheel.sources import schemas
from cartwheel.sources.feeds import RAW, assign_item_ids


def referring_tables(name: str) -> list[str]:
    """The tables that refer to ``name``, directly or through others."""
    found: list[str] = []
    for child, _, parent, _ in schemas.REFERENCES:
        if parent == name and child not in found:
            found += [child, *(t for t in referring_tables(child) if t != child)]
    return found


def load_full_refresh(store: Store, name: str, rows: DataFrame, cascade: bool = True) -> int:
    """Replace the table ``name`` with ``rows`` and return the rows written.

    With ``cascade``, the tables that refer to it are emptied in the same step,
    since their rows may have lost their parents. Empty input changes nothing.
    """
    if rows.isEmpty():
        return 0
    staged = store.stage(name, rows)
    children = referring_tables(name) if cascade else []
    store.publish({t: Files(files.schema, []) for t, files in store.tables().items() if t in children}
                  | {name: staged})
    return store.open(staged).count()


def load_incremental(store: Store, name: str, rows: DataFrame, watermark: str) -> int:
    """Append the rows whose ``watermark`` is strictly above the table's
    largest value (all rows when the table is absent or empty) and return the
    rows written. Rerunning with the same input writes nothing."""
    stored = store.read(name)
    mark = stored.agg(F.max(watermark)).first()[0] if stored is not None else None
    new = rows if mark is None else rows.filter(F.col(watermark) > F.lit(mark))
    if new.isEmpty():
        return 0
    staged = store.stage(name, new)
    store.publish({name: appended(store, name, staged)})
    return store.open(staged).count()


def appended(store: Store, name: str, staged: Files) -> Files:
    """The published table with the staged rows after it."""
    files = store.tables().get(name)
    return staged if files is None else files.plus(staged)


def stage_quarantine(store: Store, classified: DataFrame, source: str) -> dict[str, Files]:
    """The rows of an extract that have a ``reason``, to replace its quarantine."""
    rows = classified.filter(F.col("reason").isNotNull()) \
        .select(F.lit(source).alias("source"), F.col(RAW).alias("fields"), "reason")
    return {f"{source}_quarantine": store.stage(f"{source}_quarantine", rows)}


ORDER_LOAD_REPORT = T.StructType([
    T.StructField("rows_offered", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("rows_at_or_below_mark", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("new_mark", T.DateType()),
    T.StructField("outcome", T.StringType()),
])

ITEM_LOAD_REPORT = T.StructType([
    T.StructField("rows_offered", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("rows_skipped", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def load_orders_incremental(store: Store, order_feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Append the raw order extract to ``shop_orders`` above the date mark.

    Rows that fail parsing, lack customer_id or order_date, or name an unknown
    customer go to ``order_feed_quarantine``. Exact repeats count once. Rows
    dated on or before the stored maximum order_date are dropped. If a remaining
    order_id is already stored, or two different remaining rows share one, no
    order is written and the outcome is 'rejected'. Returns a one-row report.
    """
    stored = store.read("shop_orders")
    mark = stored.agg(F.max("order_date")).first()[0] if stored is not None else None
    classified = checkpoint(classify_orders(order_feed, customers))
    ok = classified.filter(F.col("reason").isNull())
    above = ok if mark is None else ok.filter(F.col("order_date") > F.lit(mark))
    counts = classified.agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reason").isNull() & (F.lit(mark).isNotNull() & (F.col("order_date") <= F.lit(mark))))
        .alias("below"),
    ).first()
    changed = stage_quarantine(store, classified, "order_feed")

    candidates = above.select(*ORDER_NAMES).distinct()
    clashes = not candidates.groupBy("order_id").count().filter(F.col("count") > 1).isEmpty()
    if not clashes and stored is not None:
        clashes = not stored.select("order_id").join(candidates.select("order_id"), "order_id",
                                                     "left_semi").isEmpty()
    written, new_mark = 0, mark
    if not clashes and not candidates.isEmpty():
        staged = store.stage("shop_orders", candidates)
        written, new_mark = store.open(staged).agg(F.count(F.lit(1)), F.max("order_date")).first()
        changed["shop_orders"] = appended(store, "shop_orders", staged)
    store.publish(changed)
    row = (counts["offered"], counts["quarantined"], counts["below"], written, new_mark,
           "rejected" if clashes else "loaded")
    return store.spark.createDataFrame([row], ORDER_LOAD_REPORT)


def load_items_incremental(store: Store, item_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Append the raw line extract for orders that have no stored lines yet.

    Lines failing parsing, missing a required value, with quantity 0 or below,
    or naming an unknown product or order go to ``item_feed_quarantine``. Exact
    repeats count once. Lines of orders that already have stored lines are
    skipped. A line without an id gets a new one above every stored id. If a
    given id is already stored, or two different lines share one, no line is
    written.
    """
    orders, stored = store.read("shop_orders"), store.read("order_items")
    if orders is None:
        raise ValueError(f"no stored orders in {store.root}")
    if stored is None:
        stored = store.spark.createDataFrame([], schemas.ORDER_ITEMS)
    has_lines = stored.select("order_id").distinct().withColumn("_has", F.lit(True))
    classified = classify_items(item_feed, products, orders).join(has_lines, "order_id", "left")
    classified = checkpoint(classified.withColumn("_skip", F.col("reason").isNull() & F.col("_has").isNotNull()))
    counts = classified.agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("_skip")).alias("skipped"),
    ).first()
    changed = stage_quarantine(store, classified, "item_feed")

    lines = classified.filter(F.col("reason").isNull() & ~F.col("_skip")).select(*ITEM_NAMES).distinct()
    given = lines.filter(F.col("order_item_id").isNotNull())
    clashes = not given.groupBy("order_item_id").count().filter(F.col("count") > 1).isEmpty()
    if not clashes:
        clashes = not stored.select("order_item_id").join(given.select("order_item_id"), "order_item_id",
                                                          "left_semi").isEmpty()
    written = 0
    if not clashes and not lines.isEmpty():
        staged = store.stage("order_items", assign_item_ids(lines, stored))
        written = store.open(staged).count()
        changed["order_items"] = appended(store, "order_items", staged)
    store.publish(changed)
    row = (counts["offered"], counts["quarantined"], counts["skipped"], written,
           "rejected" if clashes else "loaded")
    return store.spark.createDataFrame([row], ITEM_LOAD_REPORT)


CATALOG_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def catalog_violations(df: DataFrame, table: str) -> int:
    """Rows and values breaking key, exact email uniqueness or length rules."""
    key = schemas.KEYS[table]
    limits = schemas.LENGTH_LIMITS[table]
    single = df.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        *[F.count_if(F.char_length(c) > n).alias(f"long_{c}") for c, n in limits.items()],
    ).first()
    bad = sum(v for v in single.asDict().values())
    uniques = [key] + (["email"] if table == "customers" else [])
    for col in uniques:
        dup = df.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
        bad += 0 if dup.isEmpty() else 1
    return bad


def catalog_full_refresh(store: Store, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each stored catalog table with its full extract.

    An extract that breaks a key, exact-email uniqueness or length rule is
    rejected and its table left untouched; an empty extract writes nothing.
    Tables that refer to these are not emptied.
    """
    rows, changed = [], {}
    for name, extract in extracts.items():
        if extract.isEmpty():
            rows.append((name, 0, "empty"))
        elif catalog_violations(extract, name):
            rows.append((name, 0, "rejected"))
        else:
            changed[name] = store.stage(name, extract.select(*schemas.BRONZE[name].names))
            rows.append((name, store.open(changed[name]).count(), "loaded"))
    store.publish(changed)
    return store.spark.createDataFrame(rows, CATALOG_REPORT)
