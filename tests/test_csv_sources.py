"""CSV sources bind by header, conform strictly, and load as documented."""

from __future__ import annotations

import csv
import logging
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import loading, warehouse
from cartwheel.plans.store import Store
from cartwheel.sources import schemas
from cartwheel.sources.csv import conform_to_schema, extract_sources, read_csv_table
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, shop


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


@pytest.fixture()
def sources(tmp_path):
    """The tiny shop as source CSV files: order columns reordered, no
    discount column in the lines, no order_item_id either."""
    folder = tmp_path / "src"
    folder.mkdir()
    _write_csv(folder / "customers.csv", [f.name for f in schemas.CUSTOMERS], CUSTOMERS)
    _write_csv(folder / "products.csv", [f.name for f in schemas.PRODUCTS], PRODUCTS)
    order_cols = ["shipping_cost", "order_id", "order_date", "customer_id", "payment_method", "order_status"]
    idx = [f.name for f in schemas.ORDERS]
    _write_csv(folder / "orders.csv", order_cols, [[r[idx.index(c)] for c in order_cols] for r in ORDERS])
    _write_csv(folder / "order_items.csv", ["order_id", "product_id", "quantity", "unit_price"],
               [(r[1], r[2], r[3], r[4]) for r in ITEMS])
    return str(folder)


def test_columns_bind_by_name_and_defaults_apply(spark, sources):
    found = extract_sources(spark, sources)
    assert set(found) == {"customers", "products", "shop_orders", "order_items"}
    orders = conform_to_schema(found["shop_orders"], "shop_orders")
    assert orders.schema == schemas.ORDERS
    by_id = {r["order_id"]: r for r in orders.collect()}
    assert by_id[1]["shipping_cost"] == D("5.00") and by_id[3]["shipping_cost"] is None
    lines = conform_to_schema(found["order_items"], "order_items").collect()
    assert {r["discount_pct"] for r in lines} == {D("0.00")}
    assert sorted(r["order_item_id"] for r in lines) == list(range(1, 11))


def test_missing_file_is_skipped_with_a_warning(spark, sources, caplog):
    os.remove(os.path.join(sources, "products.csv"))
    with caplog.at_level(logging.WARNING):
        found = extract_sources(spark, sources)
    assert "products" not in found and "products" in caplog.text


def test_bad_values_and_unknown_columns_fail(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    _write_csv(path, ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
               [(1, 1, 1, "two", "1.00")])
    with pytest.raises(Exception, match="cannot read value 'two'"):
        conform_to_schema(read_csv_table(spark, path), "order_items").collect()
    _write_csv(path, ["order_id", "colour"], [(1, "red")])
    with pytest.raises(ValueError, match="unknown columns"):
        conform_to_schema(read_csv_table(spark, path), "shop_orders")


def test_incremental_load_writes_3_then_4_then_0(spark, tmp_path):
    _, _, o, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    assert loading.load_incremental(store, "shop_orders", o.filter("order_id <= 3"), "order_date") == 3
    twice = o.unionByName(o)
    assert loading.load_incremental(store, "shop_orders", twice.dropDuplicates(), "order_date") == 4
    assert loading.load_incremental(store, "shop_orders", twice.dropDuplicates(), "order_date") == 0


def test_incremental_load_drops_same_day_orders(spark, tmp_path):
    _, _, o, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    assert loading.load_incremental(store, "shop_orders", o.filter("order_id = 1"), "order_date") == 1
    assert loading.load_incremental(store, "shop_orders", o, "order_date") == 5
    assert 2 not in {r["order_id"] for r in store.read("shop_orders").collect()}


def test_full_refresh_with_no_rows_keeps_target(spark, tmp_path):
    c, _, _, _ = shop(spark)
    store = Store(spark, str(tmp_path))
    assert loading.load_full_refresh(store, "customers", c) == 5
    assert loading.load_full_refresh(store, "customers", c.limit(0)) == 0
    assert store.read("customers").count() == 5


def test_materialize_table_and_view(spark, tmp_path):
    _, _, o, _ = shop(spark)
    root = str(tmp_path / "wh")
    out = warehouse.materialize(o, root, "gold", "orders_by_status", partition_by=["order_status"],
                                sort_by=["order_date"])
    assert out.count() == 7 and os.path.isdir(os.path.join(root, "gold", "orders_by_status",
                                                           "order_status=completed"))
    warehouse.materialize(o, root, "silver", "orders_view", kind="view")
    assert spark.table("orders_view").count() == 7


def test_refresh_from_csv_builds_calendar(spark, sources, tmp_path):
    root = str(tmp_path / "wh")
    report = {r["table_name"]: r["rows_written"] for r in
              warehouse.refresh_from_csv(spark, sources, root, "2024-06-30").collect()}
    assert report["shop_orders"] == 7 and report["order_items"] == 10
    days = Store(spark, root).read("date_dim")
    assert days.count() == 145
    assert days.filter(F.col("date_key") == F.lit("2024-01-13").cast("date")).first()["day_name"] == "Saturday"
