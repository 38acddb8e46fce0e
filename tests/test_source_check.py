"""Source checks report missing tables, empty tables and missing columns."""

from __future__ import annotations

from cartwheel.plans import jobs
from cartwheel.sources import schemas
from tests.fixtures import shop


def test_reports_each_kind_of_problem(spark, tmp_path):
    c, p, o, i = shop(spark)
    folder = str(tmp_path / "sources")
    # A made-up source folder: products absent, an empty item extract and an
    # order extract without its shipping column.
    c.write.parquet(f"{folder}/customers.parquet")
    o.write.parquet(f"{folder}/shop_orders.parquet")
    i.write.parquet(f"{folder}/order_items.parquet")
    feed = spark.createDataFrame([("1", "1", "2024-07-01", "completed", "upi")],
                                 "order_id string, customer_id string, order_date string, "
                                 "order_status string, payment_method string")
    feed.write.parquet(f"{folder}/order_feed.parquet")
    spark.createDataFrame([], schemas.ITEM_FEED).write.parquet(f"{folder}/item_feed.parquet")
    got = sorted((r["table_name"], r["problem"], r["column_name"] or "")
                 for r in jobs.source_check(spark, folder).collect())
    assert got == [("item_feed", "empty", ""), ("order_feed", "missing_column", "shipping_cost"),
                   ("products", "missing", "")]


def test_clean_folder_passes(spark, sf0001):
    assert jobs.source_check(spark, sf0001).count() == 0


def test_damaged_file_counts_as_missing(spark, sf0001, tmp_path):
    for name in ("customers", "products", "shop_orders", "order_items", "order_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Deliberately corrupted for the test: no Parquet file.
    (tmp_path / "item_feed.parquet").write_bytes(b"PAR1 made up, not a table PAR1")
    got = jobs.source_check(spark, str(tmp_path)).collect()
    assert [(r["table_name"], r["problem"]) for r in got] == [("item_feed", "missing")]
