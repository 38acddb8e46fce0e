"""Histories of buyers on a small shop, counted by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cartwheel.operators import active, history, marts, people, recommendations
from cartwheel.sources import schemas
from tests.fixtures import AS_OF, d, shop


def test_segments_come_from_where_they_went(spark):
    _, _, orders, items = shop(spark)
    rows = history.rfm_segment_migration(marts.fct_orders(orders, items), AS_OF).collect()
    assert {r["snapshot_date"] for r in rows} == {dt.date(2024, m, 1) for m in range(2, 7)}
    went, came = Counter(), Counter()
    for r in rows:
        went[r["snapshot_date"], r["to_segment"]] += r["customers"]
        if r["from_segment"]:
            before = (r["snapshot_date"] - dt.timedelta(days=1)).replace(day=1)
            came[before, r["from_segment"]] += r["customers"]
    assert came == Counter({key: n for key, n in went.items() if key[0] < dt.date(2024, 6, 1)})


def test_snapshots_know_only_the_past(spark):
    _, _, orders, items = shop(spark)
    rows = {(r["snapshot_date"].month, r["customer_id"]): r
            for r in history.customer_snapshots(marts.fct_orders(orders, items), AS_OF).collect()}
    assert rows[2, 1][2:4] == (22, 2) and rows[2, 1]["next_90_days"] == 1
    assert rows[4, 1]["frequency"] == 3 and rows[4, 1]["recency_days"] == 1 and (4, 2) not in rows
    assert rows[6, 3]["next_90_days"] is None and (6, 4) not in rows


def test_buyers_of_any_period(spark):
    _, _, orders, _ = shop(spark)
    daily = active.daily_buyers(orders.unionByName(orders))
    assert active.buyers_between(daily, d("2024-03-31"), d("2024-05-16")) == 3
    rows = {(r["as_of_date"], r["window_days"]): r["active_customers"]
            for r in active.rolling_active_customers(daily, (1, 2, 100)).collect()}
    assert len(rows) == 3 * 128
    assert [rows[d("2024-04-01"), w] for w in (1, 2, 100)] == [1, 2, 2] and rows[d("2024-04-02"), 1] == 0
    assert active.rolling_active_customers(daily.limit(0)).count() == 0


def test_people_share_a_cleaned_email(spark):
    customers, _, orders, items = shop(spark)
    # Made-up accounts: one more of Ada's, and three without an email.
    more = spark.createDataFrame([(9, None, None, "ada@EXAMPLE.com", None, None, None, None),
                                  *[(i, None, None, mail, None, None, None, None)
                                    for i, mail in ((10, None), (11, None), (12, " "))]], schemas.CUSTOMERS)
    rows = people.customer_deduplication(marts.dim_customers(customers.unionByName(more), orders, items)).collect()
    assert sorted(r["customer_ids"] for r in rows) == [[1, 9], [2], [3], [4], [5], [10], [11], [12]]


def test_recommendations_need_a_shared_basket(spark):
    _, products, orders, items = shop(spark)
    got = recommendations.product_recommendations(orders, items, products, min_count=2).collect()
    assert got == []  # the only buyers of 1 or 2 have both
    only_pan = orders.filter("order_id = 3").selectExpr("50L order_id", "5L customer_id", "order_date", "order_status",
                                                        "payment_method", "shipping_cost")
    line = items.filter("order_id = 3").selectExpr("50L order_item_id", "50L order_id", "product_id", "quantity",
                                                   "unit_price", "discount_pct")
    got = recommendations.product_recommendations(orders.unionByName(only_pan), items.unionByName(line), products,
                                                  min_count=2).collect()
    assert [tuple(r) for r in got] == [(5, 1, 1, 2, 0.6)]


def test_recommendations_go_on_after_products_that_the_buyer_owns(spark):
    # Product 1 is bought with 2 in nine orders, with 3 in eight, ... and with 9 in two. Buyer 1 has 2 to 8.
    baskets = [(10 * p + i, 100 + p, (1, p)) for p in range(2, 10) for i in range(11 - p)]
    baskets += [(500 + p, 1, (p,)) for p in range(2, 9)] + [(600, 1, (1,))]
    day = d("2024-01-01")
    orders = spark.createDataFrame([(o, c, day, "completed") for o, c, _ in baskets],
                                   "order_id long, customer_id long, order_date date, order_status string")
    items = spark.createDataFrame([(o, p) for o, _, held in baskets for p in held], "order_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 10)], "product_id long")
    for limit in (1, 2, 5):
        got = recommendations.product_recommendations(orders, items, products, limit, min_count=2)
        assert [tuple(r) for r in got.filter("customer_id = 1").collect()] == [(1, 1, 9, 1, 0.0444)]


def test_recommendations_keep_what_they_need_of_the_order_lines(spark, tmp_path):
    _, products, orders, items = shop(spark)
    items.write.parquet(f"{tmp_path}/lines")
    got = recommendations.product_recommendations(orders, spark.read.parquet(f"{tmp_path}/lines"), products)
    assert got.inputFiles() and not [f for f in got.inputFiles() if "/lines/" in f]  # else all are shuffled again
