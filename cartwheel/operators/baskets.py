"""Market-basket analysis: co-purchased product pairs, category pairs and
frequent product sets.

A basket is the set of distinct products on one order's lines, whatever the
order's status. Co-occurrence counting is an equi-join of basket rows on
order_id with an ordering residual (a < b), so each unordered pair is counted
once per basket. Products seen in fewer baskets than the threshold cannot be in
a qualifying pair and are dropped before pairing (lossless pruning). Pair counts
are combined map-side before the shuffle.

A basket of n products has n squared pairs. Very large baskets are few, so most
of their products are in exactly the same ones. These are counted by such groups
of products, and only pairs that reach the threshold are written out.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint, stored
from cartwheel.functions.money import as_count, rounded_ratio, with_integer_ratio


#: Baskets of more products than this are counted by groups of products.
LARGE_BASKET = 1000


def baskets(items: DataFrame, item: str = "product_id") -> DataFrame:
    """Distinct (order_id, item) rows; NULLs carry no basket or item."""
    return items.select("order_id", item).filter(F.col("order_id").isNotNull() & F.col(item).isNotNull()) \
        .distinct()


def item_support(basket_rows: DataFrame, item: str = "product_id") -> DataFrame:
    """Baskets holding each item."""
    return basket_rows.groupBy(item).agg(F.count(F.lit(1)).alias("baskets"))


def frequent_baskets(basket_rows: DataFrame, item: str = "product_id", min_count: int = 1,
                     catalogue: DataFrame | None = None) -> DataFrame:
    """Basket rows of items found in at least ``min_count`` baskets, and in
    ``catalogue`` if given. The deduplicated rows are stored once, because they feed both
    sides of the pair self-join and the item supports. Pruning is lossless for
    pairs and keeps the support of every remaining item. The items to leave out
    are mostly few, so removing them moves no basket rows."""
    rows = stored(basket_rows)
    if min_count > 1 or catalogue is not None:
        support = item_support(rows, item)
        rare = support.filter(F.col("baskets") < min_count).select(item)
        if catalogue is not None:  # joined to one row per item, so a popular one is no hot key
            rare = rare.unionByName(support.select(item).join(catalogue.select(item), item, "left_anti")).distinct()
        rows = rows.join(stored(rare), item, "left_anti")
    return rows


def pair_counts(basket_rows: DataFrame, item: str = "product_id", min_count: int = 1) -> DataFrame:
    """(item_a, item_b, count) over baskets with item_a < item_b, keeping
    counts >= min_count. ``basket_rows`` should come from ``frequent_baskets``
    with the same ``min_count``."""
    rows = basket_rows.select("order_id", F.col(item).alias("item"))
    large = checkpoint(rows.groupBy("order_id").count().filter(F.col("count") > LARGE_BASKET).select("order_id"))
    if large.isEmpty():
        counted = _plain_pairs(rows)
    else:
        counted = _with_large_baskets(_plain_pairs(rows.join(large, "order_id", "left_anti")),
                                      rows.join(large, "order_id", "left_semi"), min_count)
    return counted.filter(F.col("count") >= min_count) if min_count > 1 else counted


def _plain_pairs(rows: DataFrame) -> DataFrame:
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, F.col("a.order_id") == F.col("b.order_id")).filter(F.col("a.item") < F.col("b.item"))
    return pairs.groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.count(F.lit(1)).alias("count"))


def _with_large_baskets(pairs: DataFrame, large: DataFrame, min_count: int) -> DataFrame:
    """Add what the rows of large baskets contribute to the pairs of the others.

    Items with the same list of large baskets form a group. Pairs found only in
    large baskets are written out where their groups share ``min_count`` of them.
    """
    pairs = checkpoint(pairs)
    held = checkpoint(large.groupBy("item").agg(F.sort_array(F.collect_list("order_id")).alias("held")))
    shared = F.coalesce(F.size(F.array_intersect("held_a", "held_b")), F.lit(0))
    seen = (pairs.join(held.select(F.col("item").alias("item_a"), F.col("held").alias("held_a")), "item_a", "left")
            .join(held.select(F.col("item").alias("item_b"), F.col("held").alias("held_b")), "item_b", "left")
            .select("item_a", "item_b", (F.col("count") + F.when(F.col("held_a").isNotNull() & F.col("held_b").isNotNull(),
                                                                 shared).otherwise(0)).alias("count")))
    groups = held.select("held").distinct().select("held", F.explode("held").alias("order_id"))
    together = (groups.withColumnRenamed("held", "held_a").join(groups.withColumnRenamed("held", "held_b"), "order_id")
                .groupBy("held_a", "held_b").agg(F.count(F.lit(1)).alias("count"))
                .filter(F.col("count") >= min_count))
    only = (together.join(held.select(F.col("item").alias("item_a"), F.col("held").alias("held_a")), "held_a")
            .join(held.select(F.col("item").alias("item_b"), F.col("held").alias("held_b")), "held_b")
            .filter(F.col("item_a") < F.col("item_b")).select("item_a", "item_b", "count")
            .join(pairs, ["item_a", "item_b"], "left_anti"))
    return seen.unionByName(only)


def product_pairs(items: DataFrame, min_count: int = 3, limit: int = 50) -> DataFrame:
    """The ``limit`` product pairs bought together in the most baskets, among
    pairs seen in at least ``min_count``; ties by product ids."""
    pairs = pair_counts(frequent_baskets(baskets(items), "product_id", min_count), "product_id", min_count)
    return pairs.orderBy(F.col("count").desc(), "item_a", "item_b").limit(limit).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("count").alias("times_bought_together"))


def product_affinity(items: DataFrame, orders: DataFrame, products: DataFrame,
                     min_count: int = 3, limit: int = 50) -> DataFrame:
    """Frequent pairs of catalogued products with names, support (share of all
    orders) and confidence from the lower-id product to the other, to 4 places."""
    rows = frequent_baskets(baskets(items), "product_id", min_count, products)
    support = item_support(rows)
    pairs = pair_counts(rows, "product_id", min_count)
    top = pairs.orderBy(F.col("count").desc(), "item_a", "item_b").limit(limit)
    all_orders = orders.agg(F.count_distinct("order_id")).scalar()
    names = products.select("product_id", "product_name")
    out = (top.join(names.select(F.col("product_id").alias("item_a"), F.col("product_name").alias("product_a_name")),
                    "item_a", "left")
           .join(names.select(F.col("product_id").alias("item_b"), F.col("product_name").alias("product_b_name")),
                 "item_b", "left")
           .join(support.select(F.col("product_id").alias("item_a"), F.col("baskets").alias("_support_a")),
                 "item_a", "left"))
    return out.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        "product_a_name", "product_b_name", F.col("count").alias("pair_count"),
        rounded_ratio(as_count(F.col("count")), as_count(all_orders), 4).cast("double").alias("support"),
        rounded_ratio(as_count(F.col("count")), as_count(F.col("_support_a")), 4).cast("double")
        .alias("confidence_a_to_b"),
    )


def basket_lift(items: DataFrame, orders: DataFrame, products: DataFrame,
                min_count: int = 3, limit: int = 50) -> DataFrame:
    """The top product pairs of ``product_affinity`` with confidence in both
    directions and lift = P(a and b) / (P(a) x P(b)) over all orders, each
    exact and rounded half away from zero to 4 places.

    Lift above 1 means the pair is bought together more often than two
    independent products would be; it is the usual cross-sell ranking signal.
    """
    rows = frequent_baskets(baskets(items), "product_id", min_count, products)
    support = item_support(rows)
    pairs = pair_counts(rows, "product_id", min_count)
    top = pairs.orderBy(F.col("count").desc(), "item_a", "item_b").limit(limit)
    all_orders = orders.agg(F.count_distinct("order_id")).scalar()
    out = (top.join(support.select(F.col("product_id").alias("item_a"), F.col("baskets").alias("_sa")), "item_a", "left")
           .join(support.select(F.col("product_id").alias("item_b"), F.col("baskets").alias("_sb")), "item_b", "left"))
    n = as_count(F.col("count"))
    out = out.withColumn("_lift_num", F.col("count").cast("decimal(38,0)") * all_orders.cast("decimal(38,0)")) \
        .withColumn("_lift_den", F.col("_sa").cast("decimal(38,0)") * F.col("_sb").cast("decimal(38,0)"))
    out = with_integer_ratio(out, "_lift_num", "_lift_den", 4, "_lift")
    return out.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("count").alias("pair_count"),
        rounded_ratio(n, as_count(all_orders), 4).cast("double").alias("support"),
        rounded_ratio(n, as_count(F.col("_sa")), 4).cast("double").alias("confidence_a_to_b"),
        rounded_ratio(n, as_count(F.col("_sb")), 4).cast("double").alias("confidence_b_to_a"),
        F.col("_lift").cast("double").alias("lift"),
    )


def category_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders holding both categories of each pair category_a < category_b
    (byte order of the UTF-8 text); every pair seen at least once.

    Lines are reduced to distinct (order, product) first, and products to
    their category with a join on the small product side.
    """
    order_products = baskets(items)
    cats = products.select("product_id", "category").filter(F.col("category").isNotNull())
    order_cats = order_products.join(cats, "product_id", "inner").select("order_id", "category").distinct()
    pairs = pair_counts(frequent_baskets(order_cats, "category"), "category")
    return pairs.select(F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"),
                        F.col("count").alias("co_occurrences"))


def frequent_product_sets(items: DataFrame, min_share: float | str | Decimal = "0.0005",
                          max_size: int = 4) -> DataFrame:
    """All sets of 2..max_size products contained in at least
    m = ceil(min_share x baskets) baskets, found level by level (Apriori).

    A k-set is grown from its (k-1)-element prefix, which must itself be
    frequent, by adding a larger product from the same basket; each basket
    therefore yields each candidate once and counts are exact. Occurrences of
    each level are checkpointed so iterations do not recompute earlier ones.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    rows = baskets(items)
    total = items.select("order_id").filter(F.col("order_id").isNotNull()).distinct().count()
    threshold = max(1, math.ceil(Decimal(str(min_share)) * total))
    support = item_support(rows).filter(F.col("baskets") >= threshold).select("product_id")
    rows = checkpoint(rows.join(support, "product_id", "left_semi"))
    # Level 2 from pairs; later levels extend occurrences of frequent sets.
    occ = (rows.select("order_id", F.col("product_id").alias("a"))
           .join(rows.select("order_id", F.col("product_id").alias("b")), "order_id")
           .filter(F.col("a") < F.col("b"))
           .select("order_id", F.array("a", "b").alias("products")))
    results = []
    size = 2
    while True:
        occ = checkpoint(occ)
        counts = occ.groupBy("products").agg(F.count(F.lit(1)).alias("orders")) \
            .filter(F.col("orders") >= threshold)
        counts = checkpoint(counts)
        results.append(counts.select("products", F.lit(size).alias("size"), "orders"))
        if size >= max_size or counts.isEmpty():
            break
        frequent_occ = occ.join(counts.select("products"), "products", "left_semi")
        grown = frequent_occ.join(rows.select("order_id", F.col("product_id").alias("p")), "order_id") \
            .filter(F.col("p") > F.element_at("products", -1))
        occ = grown.select("order_id", F.concat("products", F.array("p")).alias("products"))
        size += 1
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("products", F.col("size").cast("int").alias("size"), "orders")
