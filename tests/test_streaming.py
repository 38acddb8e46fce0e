"""Streaming ingestion is exactly once across restarts and matches batch."""

from __future__ import annotations

import os

from cartwheel.sources import schemas
from cartwheel.streaming import orders as streaming
from tests.fixtures import shop

HEADER = "order_id,customer_id,order_date,order_status,payment_method,shipping_cost\n"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


def test_ingest_survives_restart_and_quarantines_conflicts(spark, tmp_path):
    c, _, o, _ = shop(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Extract lines made up for the test: new orders, a repeat, a conflict and bad rows.
    _write(src, "a.csv", ["10,1,2024-07-01,completed,upi,1.00", "11,2,2024-07-02,completed,upi,",
                          "10,1,2024-07-01,completed,upi,1.00", "12,1,2024-07-02,pending,cod,2.00"])
    q = streaming.start_order_ingest(spark, src, out, ckpt, o, c)
    q.awaitTermination()
    first = {r["order_id"] for r in streaming.ingested_orders(spark, out).collect()}
    assert first == {10, 11, 12}
    _write(src, "b.csv", ["12,2,2024-07-02,pending,cod,2.00", "13,77,2024-07-03,completed,upi,1.00",
                          "14,1,2024-01-01,completed,upi,1.00", "1,1,2024-07-05,completed,upi,1.00",
                          "15,1,02/07/2024,completed,upi,1.00"])
    q = streaming.start_order_ingest(spark, src, out, ckpt, o, c)
    q.awaitTermination()
    final = streaming.ingested_orders(spark, out)
    assert final.schema == schemas.ORDERS
    assert sorted(r["order_id"] for r in final.collect()) == [10, 11]
    reasons = sorted((r["fields"][0], r["reason"]) for r in streaming.ingest_quarantine(spark, out).collect())
    assert reasons == [("1", "order_already_stored"), ("12", "conflicting_versions"),
                       ("12", "conflicting_versions"), ("13", "unknown_customer"), ("15", "unparseable")]


def test_orders_per_day_counts_distinct_ids(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write(src, "a.csv", ["10,1,2024-07-01,completed,upi,1.00", "10,1,2024-07-01,completed,upi,1.00",
                          "11,1,2024-07-01,completed,upi,1.00", "12,,2024-07-01,pending,upi,1.00"])
    q = streaming.start_orders_per_day(spark, src, out, ckpt)
    q.awaitTermination()
    _write(src, "b.csv", ["13,2,2024-07-01,completed,upi,1.00", "14,2,,completed,upi,1.00",
                          "15,3,2024-07-01,completed,upi,\"4,50\""])
    q = streaming.start_orders_per_day(spark, src, out, ckpt)
    q.awaitTermination()
    got = {(str(r["order_date"]), r["order_status"]): (r["orders"], r["customers"])
           for r in spark.read.parquet(out).collect()}
    assert got == {("2024-07-01", "completed"): (3, 2), ("2024-07-01", "pending"): (1, 0)}


def test_groups_without_ids_count_zero_and_quotes_survive(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up extract lines; the second status holds a quote and a line break.
    _write(src, "a.csv", [",,2024-07-01,odd,upi,1.00", '10,1,2024-07-01,"on ""hold""\nagain",upi,1.00'])
    streaming.start_orders_per_day(spark, src, out, ckpt).awaitTermination()
    assert sorted(tuple(r)[1:] for r in spark.read.parquet(out).collect()) == [
        ("odd", 0, 0), ('on "hold"\nagain', 1, 1)]


def test_a_restart_keeps_the_first_date_mark(spark, tmp_path):
    c, _, o, _ = shop(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write(src, "a.csv", ["10,1,2024-07-01,completed,upi,1.00"])
    streaming.start_order_ingest(spark, src, out, ckpt, o, c).awaitTermination()
    # Made up for the test: a later order got stored while the stream was down.
    later = o.unionByName(o.limit(1).selectExpr("99L order_id", "customer_id", "date'2024-08-01' order_date",
                                                "order_status", "payment_method", "shipping_cost"))
    _write(src, "b.csv", ["11,1,2024-07-02,completed,upi,1.00"])
    streaming.start_order_ingest(spark, src, out, ckpt, later, c).awaitTermination()
    assert sorted(r["order_id"] for r in streaming.ingested_orders(spark, out).collect()) == [10, 11]
