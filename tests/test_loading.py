"""Loads validate before writing, append only new data and are idempotent."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import loading, warehouse
from cartwheel.plans.store import Store
from cartwheel.sources import schemas
from cartwheel.sources.export import export_reports, read_json_records
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, shop


def _feed_rows(rows):
    return [tuple(None if v is None else str(v) for v in r) for r in rows]


@pytest.fixture()
def stored(spark, tmp_path):
    """A store holding orders 1-3 and their lines."""
    c, p, o, i = shop(spark)
    store = Store(spark, str(tmp_path / "wh"))
    store.publish({"shop_orders": store.stage("shop_orders", o.filter("order_id <= 3")),
                   "order_items": store.stage("order_items", i.filter("order_id <= 3"))})
    return store, c, p


def test_order_load_appends_above_mark_then_nothing(spark, stored):
    store, customers, _ = stored
    # All seven orders offered twice: a mark load appends 4-7 once.
    feed = spark.createDataFrame(_feed_rows(ORDERS) * 2, schemas.ORDER_FEED)
    first = loading.load_orders_incremental(store, feed, customers).first()
    assert (first["rows_offered"], first["rows_quarantined"], first["rows_written"], first["outcome"]) == \
           (14, 0, 4, "loaded")
    assert first["rows_at_or_below_mark"] == 6
    again = loading.load_orders_incremental(store, feed, customers).first()
    assert again["rows_written"] == 0 and again["outcome"] == "loaded"
    assert store.read("shop_orders").count() == 7


def test_order_load_rejects_key_clash(spark, stored):
    store, customers, _ = stored
    rows = _feed_rows([(8, 1, "2024-07-01", "completed", "upi", "1.00"),
                       (8, 2, "2024-07-02", "completed", "upi", "1.00")])
    feed = spark.createDataFrame(rows, schemas.ORDER_FEED)
    report = loading.load_orders_incremental(store, feed, customers).first()
    assert report["outcome"] == "rejected" and report["rows_written"] == 0
    assert store.read("shop_orders").count() == 3


def test_order_load_quarantines_unknown_customer(spark, stored):
    store, customers, _ = stored
    feed = spark.createDataFrame(_feed_rows([(9, 99, "2024-07-01", "completed", "upi", "1.00")]),
                                 schemas.ORDER_FEED)
    report = loading.load_orders_incremental(store, feed, customers).first()
    assert report["rows_quarantined"] == 1 and report["rows_written"] == 0
    assert [r["reason"] for r in store.read("order_feed_quarantine").collect()] == ["unknown_customer"]


def test_item_load_skips_stored_orders_and_assigns_ids(spark, stored):
    store, customers, products = stored
    orders = spark.createDataFrame(_feed_rows(ORDERS), schemas.ORDER_FEED)
    loading.load_orders_incremental(store, orders, customers)
    rows = _feed_rows(ITEMS) + [(None, "5", "3", "1", "5.00", "0"), (None, "5", "3", "1", "5.00", "0")]
    feed = spark.createDataFrame(rows, schemas.ITEM_FEED)
    args = (store, feed, products)
    report = loading.load_items_incremental(*args).first()
    assert (report["rows_offered"], report["rows_skipped"], report["rows_written"], report["outcome"]) == \
           (12, 5, 6, "loaded")
    items = store.read("order_items")
    assert items.count() == 11 and items.select("order_item_id").distinct().count() == 11
    assert loading.load_items_incremental(*args).first()["rows_written"] == 0


def test_catalog_refresh_rejects_and_keeps_target(spark, tmp_path):
    c, p, _, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    ok = loading.catalog_full_refresh(store, {"customers": c}).first()
    assert (ok["rows_written"], ok["outcome"]) == (5, "loaded")
    bad = c.unionByName(c.filter("customer_id = 1"))
    report = loading.catalog_full_refresh(store, {"customers": bad, "products": p.limit(0)}).collect()
    assert [(r["table_name"], r["outcome"]) for r in report] == [("customers", "rejected"), ("products", "empty")]
    assert store.read("customers").count() == 5


def _extracts(spark):
    c, p, o, i = shop(spark)
    return {"customers": c, "products": p, "shop_orders": o, "order_items": i}


def test_refresh_writes_nothing_on_constraint_violation(spark, tmp_path):
    ex = _extracts(spark)
    ex["shop_orders"] = ex["shop_orders"].unionByName(
        spark.createDataFrame([(99, 42, None, "completed", "upi", D("0"))], schemas.ORDERS))
    root = str(tmp_path / "wh")
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.refresh_warehouse(spark, ex, root, "2024-06-30")
    assert not (tmp_path / "wh").exists()


def test_refresh_reports_rows_and_reruns_append_nothing(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = warehouse.refresh_warehouse(spark, _extracts(spark), root, "2024-06-30")
    report = {r["table_name"]: r for r in first.collect()}
    assert report["shop_orders"]["rows_written"] == 7
    assert report["customers"]["checks_failed"] == 0
    assert report["customer_rfm"]["rows_written"] == 3
    again = warehouse.refresh_warehouse(spark, _extracts(spark), root, "2024-06-30", raise_on_failed_checks=False)
    assert {r["table_name"]: r["rows_written"] for r in again.collect()}["shop_orders"] == 0


def test_json_export_round_trips(spark, tmp_path):
    c, p, o, i = shop(spark)
    from cartwheel.operators import reports

    rep = {"monthly_revenue": reports.monthly_revenue(o, i),
           "top_rfm_customers": reports.top_rfm_customers(o, i, "2024-06-30")}
    out = export_reports(spark, rep, str(tmp_path / "export"))
    assert {r["report"]: r["records"] for r in out.collect()} == {"monthly_revenue": 3, "top_rfm_customers": 2}
    back = read_json_records(spark, str(tmp_path / "export" / "top_rfm_customers"), rep["top_rfm_customers"].schema)
    assert sorted(back.collect()) == sorted(rep["top_rfm_customers"].collect())
    text = spark.read.text(str(tmp_path / "export" / "monthly_revenue")).collect()[0][0]
    assert '"month":"2024-' in text


def test_refresh_failure_lists_pending_status(spark, tmp_path):
    ex = _extracts(spark)
    ex["shop_orders"] = ex["shop_orders"].withColumn(
        "order_status", F.when(F.col("order_id") == 7, "pending").otherwise(F.col("order_status")))
    with pytest.raises(warehouse.QualityCheckFailed) as failed:
        warehouse.refresh_warehouse(spark, ex, str(tmp_path / "wh"), "2024-06-30")
    names = {(c["model"], c["check_name"]) for c in failed.value.checks if not c["passed"]}
    assert ("stg_orders", "accepted_values") in names


def test_customers_fixture_is_consistent():
    assert len(CUSTOMERS) == 5 and len(PRODUCTS) == 4


def test_late_and_changed_orders_need_a_rebuild(spark, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.refresh_warehouse(spark, _extracts(spark), root, "2024-06-30")
    day2 = _extracts(spark)
    late = spark.createDataFrame([(8, 3, ORDERS[0][2], "completed", "upi", ORDERS[0][5])], schemas.ORDERS)
    line = spark.createDataFrame([(11, 8, 1, 1, ITEMS[0][4], ITEMS[0][5])], schemas.ORDER_ITEMS)
    changed = day2["shop_orders"].replace("completed", "returned", "order_status").filter("order_id = 4")
    day2["shop_orders"] = day2["shop_orders"].filter("order_id <> 4").unionByName(changed).unionByName(late)
    day2["order_items"] = day2["order_items"].unionByName(line)
    with pytest.raises(warehouse.ConstraintViolation) as failure:
        warehouse.refresh_warehouse(spark, day2, root, "2024-06-30")
    assert failure.value.count == failure.value.violations.count() > 0
    warehouse.rebuild_warehouse(spark, day2, root, "2024-06-30")
    stored = {r["order_id"]: r["order_status"] for r in Store(spark, root).read("shop_orders").collect()}
    assert len(stored) == 8 and stored[4] == "returned"
