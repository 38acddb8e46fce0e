"""Products to recommend to each buyer from what others bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.lineage import stored
from cartwheel.functions.money import as_count, rounded_ratio
from cartwheel.operators.baskets import baskets, frequent_baskets, item_support, pair_counts
from cartwheel.operators.orders import completed_orders


def product_confidence(items: DataFrame, products: DataFrame, min_count: int = 3) -> DataFrame:
    """How often each catalogued ``candidate`` is in a basket that holds ``because_of``.

    Only pairs found in at least ``min_count`` baskets. ``both`` baskets hold
    the two, ``alone`` hold ``because_of``. ``place`` numbers the candidates of
    a product from 1, best first, ties by id.
    """
    rows = frequent_baskets(baskets(items), "product_id", min_count)
    pairs = pair_counts(rows, "product_id", min_count)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("item_a").alias("because_of"), F.col("item_b").alias("candidate")),
        F.struct(F.col("item_b").alias("because_of"), F.col("item_a").alias("candidate")))).alias("p"), "count") \
        .select("p.*", F.col("count").alias("both"))
    support = item_support(rows).select(F.col("product_id").alias("because_of"), F.col("baskets").alias("alone"))
    best_first = Window.partitionBy("because_of").orderBy(F.desc("both"), "candidate")
    return (both.join(products.select(F.col("product_id").alias("candidate")), "candidate", "left_semi")
            .join(support, "because_of").withColumn("place", F.row_number().over(best_first)))


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, limit: int = 5,
                            min_count: int = 3) -> DataFrame:
    """Up to ``limit`` products for each buyer, most likely ones first.

    A candidate's score is its highest confidence from a product in the buyer's
    latest completed order with lines. Products that they have already bought
    are left out.

    A buyer's best candidates are among the first ``limit`` of each product that
    they don't own. Few buyers own many of a product's first candidates, so only
    these go on in its list, at most to place ``limit`` + n if they own n
    products. The lists are kept in pages of 1, 2, 4, ... places, so a popular
    product's long one isn't copied to all of its buyers.
    """
    done = completed_orders(orders).select("customer_id", "order_id", "order_date")
    bought = stored(items.select("order_id", "product_id").join(done, "order_id").groupBy("customer_id", "product_id")
                    .agg(F.max(F.struct("order_date", "order_id")).alias("last")))
    owned = bought.select("customer_id", "product_id")
    # Products of the latest order are those last bought in it.
    latest = bought.groupBy("customer_id").agg(F.max("last")["order_id"].alias("order_id"),
                                               (F.count(F.lit(1)) + limit).alias("_needed"))
    recent = stored(bought.select("customer_id", F.col("product_id").alias("because_of"), F.col("last.order_id"))
                    .join(latest, ["customer_id", "order_id"]).drop("order_id"))

    def page(place):
        return F.floor(F.log2(place)).cast("int")

    scores = stored(product_confidence(items, products, min_count).withColumn("_page", page(F.col("place"))).select(
        "because_of", "_page", F.col("candidate").alias("product_id"), "both", "alone"))
    first = page(F.lit(limit))

    def not_owned(wanted: DataFrame, candidates: DataFrame, on: list[str]) -> DataFrame:
        return (wanted.join(candidates, on).select("customer_id", "product_id", "because_of", "both", "alone")
                .join(owned, ["customer_id", "product_id"], "left_anti"))

    near = stored(not_owned(recent.drop("_needed"), scores.where(F.col("_page") <= first), ["because_of"]))
    longer = scores.where(F.col("_page") == first + 1).select("because_of").distinct()
    enough = near.groupBy("customer_id", "because_of").count().where(F.col("count") >= limit)
    further = (recent.join(longer, "because_of", "left_semi").join(enough, ["customer_id", "because_of"], "left_anti")
               .where(page(F.col("_needed")) > first)
               .withColumn("_page", F.explode(F.sequence(first + 1, page(F.col("_needed"))))).drop("_needed"))
    found = near.unionByName(not_owned(further, scores, ["because_of", "_page"]))

    exact = as_count("both") / as_count("alone")
    # Dealt by customer once, for the grouping and the ranks.
    best = found.repartition("customer_id").groupBy("customer_id", "product_id").agg(
        F.max(F.struct(exact.alias("_exact"), -F.col("because_of"), "both", "alone")).alias("_best"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("_best._exact"), "product_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= limit).select(
        "customer_id", "rank", "product_id", (-F.col("_best.col2")).alias("because_of"),
        rounded_ratio(as_count("_best.both"), as_count("_best.alone"), 4).cast("double").alias("score"))
