"""Late, new and changed orders reach the stored tables once."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cartwheel.plans import store as stores, warehouse
from cartwheel.plans.corrections import merge_corrections
from cartwheel.plans.gold import merge_into_gold
from cartwheel.plans.store import Store
from cartwheel.sources import schemas
from tests.fixtures import AS_OF, ITEMS, ORDERS, shop


def _text(rows):
    return [tuple(None if v is None else str(v) for v in row) for row in rows]


@pytest.fixture()
def store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ORDERS_PER_BLOCK", 3)
    customers, products, orders, items = shop(spark)
    store = Store(spark, str(tmp_path))
    tables = {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}
    store.publish({name: store.stage(name, rows) for name, rows in tables.items()})
    return store


# Extract rows made up for the test.
ORDER_FEED = _text(ORDERS[:3]) + [
    ("4", "2", "2024-04-01", " Returned\t", None, "2.50"),      # changed, a value becomes null
    ("5", "3", "2024-05-16", "completed", "upi", "1.00"),       # unchanged, but had no lines
    ("20", "1", "2024-01-15", "completed", "upi", "1"),         # late
    ("20", "1", "2024-01-15", "COMPLETED", "upi", "1.00"),      # the same order again
    ("21", "1", "2024-07-01", "pending", "upi", "1.00"),        # new, without lines
    ("22", "1", "2024-07-01", "pending", "upi", "1.00"),        # two versions
    ("22", "1", "2024-07-02", "pending", "upi", "1.00"),
    ("23", "99", "2024-07-01", "pending", "upi", "1.00"),       # unknown customer
]
ITEM_FEED = _text(ITEMS[:6]) + [
    ("30", "4", "3", "1", "5.00", "0"),                         # the order has lines
    ("1", "5", "3", "2", "5.00", "0"),                          # a stored line has the id
    (None, "20", "1", "1", "10.00", "0"), (None, "20", "1", "1", "10.00", "0"),
    ("31", "20", "2", "1", "20.00", "0"), ("31", "20", "3", "1", "5.00", "0"),
    ("32", "22", "3", "1", "5.00", "0"), ("33", "20", "77", "1", "5.00", "0"),
]


def test_corrections_merge_once(spark, store):
    before = store.tables()["shop_orders"].paths
    feeds = (spark.createDataFrame(ORDER_FEED, schemas.ORDER_FEED), spark.createDataFrame(ITEM_FEED, schemas.ITEM_FEED))
    report = {r["order_id"]: tuple(r)[1:] for r in merge_corrections(store, *feeds).collect()}
    assert {order: (r[0], r[2], r[3], r[4], r[5]) for order, r in report.items()} == {
        4: ("changed", "returned", "completed", 3, D("20.10")),  # a line without a discount has no net
        5: ("changed", "completed", "completed", 2, D("10.00")),
        20: ("late", "completed", None, 3, D("35.00")),
        21: ("new", "pending", None, 0, D("0.00"))}

    orders = {r["order_id"]: r for r in store.read("shop_orders").collect()}
    assert sorted(orders) == [1, 2, 3, 4, 5, 6, 7, 20, 21] and store.read("shop_orders").count() == 9
    assert orders[4]["payment_method"] is None and orders[4]["order_status"] == "returned"
    ids = [r["order_item_id"] for r in store.read("order_items").collect()]
    assert len(ids) == len(set(ids)) == 14 and 31 in ids
    reasons = sorted((r["fields"][0], r["reason"]) for r in store.read("order_feed_quarantine").collect())
    assert reasons == [("22", "conflicting_versions")] * 2 + [("23", "unknown_customer")]
    assert [r["reason"] for r in store.read("item_feed_quarantine").collect()] == ["unknown_product"]
    kept = set(before) & set(store.tables()["shop_orders"].paths)
    assert {path.rpartition("=")[2] for path in kept} == {"0", "2"}

    assert merge_corrections(store, *feeds).count() == 0
    assert store.read("shop_orders").count() == 9 and store.read("order_items").count() == 14


def test_empty_extract_changes_nothing(spark, store):
    before = store.tables()["shop_orders"]
    assert merge_corrections(store, spark.createDataFrame([], schemas.ORDER_FEED),
                             spark.createDataFrame([], schemas.ITEM_FEED)).count() == 0
    assert store.tables()["shop_orders"] == before


def test_gold_follows_the_merge(spark, store):
    bronze = {name: store.read(name) for name in ("customers", "products", "shop_orders", "order_items")}
    store.publish(warehouse.stage_gold(store, bronze, AS_OF))
    feeds = (spark.createDataFrame(ORDER_FEED, schemas.ORDER_FEED), spark.createDataFrame(ITEM_FEED, schemas.ITEM_FEED))
    before = {name: store.read(name).collect() for name in warehouse.GOLD_MARTS}
    changes = {(r["table_name"], r["row_id"]): (r["change"], r["changed_columns"])
               for r in merge_into_gold(store, *feeds, AS_OF).collect()}

    bronze = {name: store.read(name) for name in bronze}
    rebuilt = warehouse.stage_gold(store, bronze, AS_OF)
    for name in warehouse.GOLD_MARTS:
        after = {r[0]: r for r in store.open(rebuilt[name]).collect()}
        assert {r[0]: r for r in store.read(name).collect()} == after
        old = {r[0]: r for r in before[name]}
        differ = {key for key in old.keys() | after.keys() if old.get(key) != after.get(key)}
        assert {key for table, key in changes if table == name} == differ
    assert changes["customer_clv", 2] == ("removed", []) and changes["fct_orders", 20] == ("added", [])
    assert changes["fct_orders", 5] == ("changed", ["order_revenue", "order_total", "total_units"])
    assert merge_into_gold(store, *feeds, AS_OF).count() == 0
