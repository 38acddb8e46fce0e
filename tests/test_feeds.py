"""Strict typing of raw extracts, new line ids and the quarantine reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cartwheel.operators import extracts
from cartwheel.sources import feeds, schemas

# Raw extract rows made up for the tests, dirty on purpose.
ORDER_ROWS = [
    ("100", "1", "2026-01-02", "completed", "card", "4.50"),
    ("101", "1", " 2026-01-02 ", "Completed  ", "card", ""),
    ("102", "1", "02/01/2026", "completed", "card", "1.00"),
    ("103", "1", "N/A", "completed", "card", "1.00"),
    ("104", "1", "2026-01-02", "completed", "card", "4,50"),
    ("105", None, "2026-01-02", "completed", None, "-2.5"),
    ("106", "999", "2026-01-02", "completed", "card", "1.234"),
    ("107", "999", "2026-02-30", "completed", "card", "1.00"),
    ("108", "999", "", "completed", "card", "1.00"),
]

ITEM_ROWS = [
    ("1", "100", "1", "2", "10.00", "0"),
    (None, "100", "1", "two", "10.00", "0"),
    (None, "100", "2", "", " 5.00", None),
    (None, "100", "2", "", " 5.00", None),
    ("3", "100", "9", "1", "1.00", "0"),
    ("4", "555", "1", "1", "1.00", "0"),
    ("5", "100", "1", "0", "1.00", "0"),
    ("6", "100", "1", "-1", "1.00", "0"),
]


def test_order_fields_parse_strictly(spark):
    raw = spark.createDataFrame(ORDER_ROWS, schemas.ORDER_FEED)
    got = {r["order_id"]: r for r in feeds.order_feed_conform(raw).collect()}
    assert set(got) == {100, 101, 105, 108}
    assert got[101]["order_date"] == dt.date(2026, 1, 2)
    assert got[101]["order_status"] == "Completed  "
    assert got[101]["shipping_cost"] is None
    assert got[105]["shipping_cost"] == D("-2.50") and got[105]["customer_id"] is None
    assert got[108]["order_date"] is None


def test_absent_columns_take_defaults(spark):
    raw = spark.createDataFrame([("7", "3", "1")], "order_id string, product_id string, quantity string")
    typed = feeds.typed_items(raw).first()
    assert typed["discount_pct"] == D("0.00") and typed["unit_price"] is None and typed["parses"]


def test_new_line_ids_are_unique_and_unused(spark):
    raw = spark.createDataFrame(ITEM_ROWS, schemas.ITEM_FEED)
    stored = spark.createDataFrame([(50, 1, 1, 1, D("1.00"), D("0"))], schemas.ORDER_ITEMS)
    lines = feeds.item_feed_conform(raw, stored).collect()
    assert len(lines) == 7
    new_ids = [r["order_item_id"] for r in lines if r["order_item_id"] > 50]
    assert len(new_ids) == 2 and len(set(new_ids)) == 2


def test_quarantine_gives_first_reason(spark):
    orders_raw = spark.createDataFrame(ORDER_ROWS, schemas.ORDER_FEED)
    items_raw = spark.createDataFrame(ITEM_ROWS, schemas.ITEM_FEED)
    customers = spark.createDataFrame([(1, "A", "B", "a@x", "X", "Y", None, "S")], schemas.CUSTOMERS)
    products = spark.createDataFrame([(1, "P", "C", "S", D("1"), D("1")), (2, "Q", "C", "S", D("1"), D("1"))],
                                     schemas.PRODUCTS)
    stored = spark.createDataFrame([], schemas.ORDERS)
    out = extracts.feed_quarantine(orders_raw, items_raw, customers, products, stored)
    got = [(r["source"], r["fields"][0], r["reason"]) for r in out.collect()]
    assert ("order_feed", "102", "unparseable") in got
    assert ("order_feed", "105", "missing_value") in got
    assert ("order_feed", "108", "unparseable") not in got and ("order_feed", "108", "missing_value") in got
    assert ("item_feed", "3", "unknown_product") in got
    assert ("item_feed", "4", "unknown_order") in got
    assert ("item_feed", "5", "bad_quantity") in got and ("item_feed", "6", "bad_quantity") in got
    assert sum(1 for g in got if g[1] is None and g[2] == "missing_value") == 2
    assert not any(g[1] == "1" for g in got if g[0] == "item_feed")


def test_feed_conform_on_odd_data(spark, odd):
    from cartwheel.sources.tables import ShopTables

    t = ShopTables(spark, odd)
    lines = feeds.item_feed_conform(t.item_feed, t.items)
    ids = lines.filter(F.col("order_item_id").isNotNull())
    assert lines.count() == ids.count()


def test_new_line_ids_avoid_those_of_rejected_rows(spark):
    # Made-up extract: the row with id 51 doesn't parse, but its id is taken.
    raw = spark.createDataFrame([("51", "1", "1", "two", "1.00", "0"), (None, "1", "2", "1", "1.00", "0")],
                                schemas.ITEM_FEED)
    stored = spark.createDataFrame([(50, 1, 1, 1, None, None)], schemas.ORDER_ITEMS)
    assert [r["order_item_id"] for r in feeds.item_feed_conform(raw, stored).collect()] == [52]
