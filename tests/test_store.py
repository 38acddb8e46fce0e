"""Stored tables change together or not at all."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import marts
from cartwheel.plans import loading, store as stores, warehouse
from cartwheel.plans.store import Store
from cartwheel.sources import schemas
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, d, shop


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.fixture()
def stop_before_publishing(monkeypatch):
    def stop(self, changed):
        raise Stopped

    def switch(on: bool):
        monkeypatch.undo()
        if on:
            monkeypatch.setattr(Store, "publish", stop)
    return switch


def test_readers_see_only_published_rows(spark, tmp_path):
    _, _, orders, items = shop(spark)
    store = Store(spark, str(tmp_path))
    assert store.tables() == {} and store.read("shop_orders") is None
    staged = store.stage("shop_orders", orders)
    assert store.read("shop_orders") is None
    store.publish({"shop_orders": staged})
    store.publish({"order_items": store.stage("order_items", items.limit(0))})
    assert store.read("shop_orders").count() == 7
    assert store.read("order_items").count() == 0 and store.read("order_items").schema == schemas.ORDER_ITEMS


def test_blocks_hold_neighbouring_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ORDERS_PER_BLOCK", 3)
    _, _, orders, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    files = store.stage("shop_orders", orders)
    inside, others = files.split([1])
    assert len(files.paths) == 3 and sorted(r["order_id"] for r in store.open(inside).collect()) == [3, 4, 5]
    assert store.open(others).count() == 4 and store.open(files).schema == schemas.ORDERS


def test_facts_by_block_equal_the_joined_ones(spark):
    _, _, orders, items = shop(spark)
    orders = orders.unionByName(orders.filter("order_id = 2")).unionByName(
        orders.filter("order_id = 1").withColumn("order_id", F.lit(None).cast(orders.schema["order_id"].dataType)))
    block = F.floor(F.col("order_id") / 3).alias("block")
    placed = marts.fct_orders(orders, items, block)
    plain = marts.fct_orders(orders, items)
    assert placed.drop("block").schema.simpleString() == plain.schema.simpleString()
    assert sorted(map(str, placed.drop("block").collect())) == sorted(map(str, plain.collect()))
    places = placed.select("block", F.spark_partition_id()).distinct().collect()
    assert len(places) == len({r["block"] for r in places}) == 4


def test_a_stopped_load_runs_again_and_loads_once(spark, tmp_path, stop_before_publishing):
    customers, _, orders, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    store.publish({"shop_orders": store.stage("shop_orders", orders.filter("order_id <= 3"))})
    feed = orders.selectExpr(*[f"cast({c} as string) {c}" for c in orders.columns])
    stop_before_publishing(True)
    with pytest.raises(Stopped):
        loading.load_orders_incremental(store, feed, customers)
    assert store.read("shop_orders").count() == 3
    stop_before_publishing(False)
    assert loading.load_orders_incremental(store, feed, customers).first()["rows_written"] == 4
    assert sorted(r["order_id"] for r in store.read("shop_orders").collect()) == list(range(1, 8))


def test_a_replaced_parent_empties_its_children(spark, tmp_path):
    customers, products, orders, items = shop(spark)
    store = Store(spark, str(tmp_path))
    tables = {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}
    store.publish({name: store.stage(name, rows) for name, rows in tables.items()})
    assert loading.load_full_refresh(store, "products", products, cascade=False) == 4
    assert store.read("order_items").count() == 10
    assert loading.load_full_refresh(store, "customers", customers) == 5
    assert [store.read(name).count() for name in tables] == [5, 4, 0, 0]


def _write_sources(folder, **tables):
    folder.mkdir()
    for name, rows in tables.items():
        with open(folder / f"{name}.csv", "w", newline="") as f:
            out = csv.writer(f)
            out.writerow(schemas.BRONZE[name].names)
            out.writerows(["" if v is None else v for v in row] for row in rows)
    return str(folder)


def test_rebuild_replaces_everything_or_nothing(spark, tmp_path, stop_before_publishing):
    root = str(tmp_path / "warehouse")
    day = (d("2024-01-01"), 2024, 1, 1, "January", 1, 1, "Monday", False)
    first = warehouse.rebuild_from_csv(spark, _write_sources(
        tmp_path / "first", customers=CUSTOMERS, products=PRODUCTS, shop_orders=ORDERS, order_items=ITEMS,
        date_dim=[day]), root, "2024-06-30")
    fill = {(r["table_name"], r["column_name"]): (r["layer"], r["rows"], r["filled"]) for r in first.collect()}
    assert fill["shop_orders", "shipping_cost"] == ("bronze", 7, 6) and fill["date_dim", "is_weekend"][1:] == (1, 1)
    assert fill["customer_rfm", "r_score"] == ("gold", 3, 3) and len({table for table, _ in fill}) == 10

    # Made up for the test: a name with quotes, white space and a line break; one order is gone, one is changed.
    name = ' "Ada",\nof Lima '
    orders = [(*ORDERS[0][:3], "returned", *ORDERS[0][4:]), *ORDERS[1:6]]
    source = _write_sources(tmp_path / "second", customers=[(1, name, *CUSTOMERS[0][2:]), *CUSTOMERS[1:]],
                            products=PRODUCTS, shop_orders=orders, order_items=ITEMS[:9])
    stop_before_publishing(True)
    with pytest.raises(Stopped):
        warehouse.rebuild_from_csv(spark, source, root, "2024-06-30")
    stop_before_publishing(False)
    store = Store(spark, root)
    assert store.read("shop_orders").count() == store.read("fct_orders").count() == 7
    second = sorted(warehouse.rebuild_from_csv(spark, source, root, "2024-06-30").collect())
    assert store.read("customers").filter("customer_id = 1").first()["first_name"] == name
    assert {r["order_id"]: r["order_status"] for r in store.read("fct_orders").collect()}[1] == "returned"
    assert store.read("fct_orders").count() == 6 and store.read("date_dim").count() == 1
    assert sorted(warehouse.rebuild_from_csv(spark, source, root, "2024-06-30").collect()) == second

    orphan = _write_sources(tmp_path / "third", shop_orders=[(1, 77, *ORDERS[0][2:])], customers=CUSTOMERS)
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.rebuild_from_csv(spark, orphan, root)
    assert store.read("shop_orders").count() == 6
    warehouse.rebuild_from_csv(spark, _write_sources(tmp_path / "fourth", customers=CUSTOMERS), root)
    assert [store.read(t).count() for t in ("customers", "products", "shop_orders", "order_items", "fct_orders")] == [
        5, 4, 0, 0, 0]
