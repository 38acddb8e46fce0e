"""Carrying merged orders into the stored Gold tables.

Only what a merge touches is computed again: the facts of its orders, the totals
of their customers, and the sales of their products as differences. RFM scores
are ranks among all buyers, so these are always given anew, from stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.lineage import checkpoint, stored
from cartwheel.functions.money import CENTS_SUM
from cartwheel.operators import marts
from cartwheel.operators.quality import union_all
from cartwheel.operators.rfm import score_rfm
from cartwheel.operators.staging import stg_order_items
from cartwheel.plans.corrections import stage_corrections
from cartwheel.plans.store import Store, block_of


def merge_into_gold(store: Store, order_feed: DataFrame, item_feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a raw extract like ``corrections.merge_corrections`` and bring the
    five Gold tables up to date, all published in one step.

    ``as_of`` must be the date that the stored Gold tables were built for.
    Returns a row per Gold row that differs afterwards (see ``changed_rows``),
    none if the same extract is merged again.
    """
    tables = store.tables()
    staged, report = stage_corrections(store, order_feed, item_feed)
    touched = stored(report.select("order_id"))
    blocks = [row[0] for row in touched.select(block_of(F.col("order_id"))).distinct().collect()]

    def near(name: str, files=None) -> DataFrame:
        return store.open((files or tables[name]).split(blocks)[0]).join(touched, "order_id", "left_semi")

    old_facts = checkpoint(near("fct_orders"))
    new_lines = near("order_items", staged.get("order_items"))
    new_facts = checkpoint(marts.fct_orders(near("shop_orders", staged["shop_orders"]), new_lines))
    changes = [changed_rows("fct_orders", "order_id", old_facts, new_facts)]
    rewritten, untouched = tables["fct_orders"].split(blocks)
    others = store.open(rewritten).join(touched, "order_id", "left_anti")
    staged["fct_orders"] = untouched.plus(store.stage("fct_orders", others.unionByName(new_facts)))

    buyers = stored(old_facts.select("customer_id").unionByName(new_facts.select("customer_id")).distinct())
    theirs = checkpoint(store.open(staged["fct_orders"]).join(buyers, "customer_id", "left_semi"))
    accounts = store.read("customers").join(buyers, "customer_id", "left_semi")
    for name, rows in {"dim_customers": marts.dim_customers_from_fct(accounts, theirs, as_of),
                       "customer_clv": marts.customer_clv(theirs)}.items():
        old = store.open(tables[name])
        changes.append(changed_rows(name, "customer_id", old.join(buyers, "customer_id", "left_semi"), rows))
        staged[name] = store.stage(name, old.join(buyers, "customer_id", "left_anti").unionByName(rows))

    scores = store.open(tables["customer_rfm"])
    values = marts.customer_rfm_values(theirs, as_of)
    staged["customer_rfm"] = store.stage("customer_rfm", score_rfm(
        scores.join(buyers, "customer_id", "left_anti").select(*values.columns).unionByName(values)))
    changes.append(changed_rows("customer_rfm", "customer_id", scores, store.open(staged["customer_rfm"])))

    products = store.open(tables["dim_products"])
    sold = _sales(new_lines, new_facts, 1).unionByName(_sales(near("order_items"), old_facts, -1)) \
        .groupBy("product_id").agg(F.sum("units").alias("_units"), F.sum("revenue").alias("_revenue"))
    moved = checkpoint(products.join(sold, "product_id").withColumns({
        "total_units_sold": F.col("total_units_sold") + F.col("_units"),
        "total_revenue": (F.col("total_revenue") + F.col("_revenue")).cast(CENTS_SUM)}).select(*products.columns))
    changes.append(changed_rows("dim_products", "product_id", products.join(moved, "product_id", "left_semi"), moved))
    staged["dim_products"] = store.stage("dim_products", products.join(moved, "product_id", "left_anti")
                                         .unionByName(moved))
    found = checkpoint(union_all(changes))
    store.publish(staged)
    return found


def _sales(lines: DataFrame, facts: DataFrame, sign: int) -> DataFrame:
    """Units and revenue per product on the lines of completed orders, times ``sign``."""
    done = marts.completed_facts(facts).select("order_id")
    return stg_order_items(lines).join(done, "order_id", "left_semi").groupBy("product_id").agg(
        (F.sum("quantity") * sign).alias("units"),
        (F.coalesce(F.sum("line_revenue"), F.lit(0)) * sign).cast(CENTS_SUM).alias("revenue"))


def changed_rows(table: str, key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that were 'added', 'removed' or 'changed', with the names of the
    columns that differ. NULL equals NULL."""
    names = sorted(c for c in before.columns if c != key)
    old = before.select(F.col(key).alias("row_id"), F.struct(*names).alias("_old"))
    new = after.select(F.col(key).alias("row_id"), F.struct(*names).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in names]))
    return (old.join(new, "row_id", "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(F.lit(table).alias("table_name"), "row_id", change.alias("change"),
                    F.when(change == "changed", differ).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns")))
