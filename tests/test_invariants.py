"""Cross-checks between analyses and the dirty-input cases of the checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cohorts, marts, orders, quality, revenue, staging
from cartwheel.sources import schemas
from cartwheel.sources.tables import ShopTables
from tests.fixtures import CUSTOMERS, ORDERS, shop


@pytest.fixture(scope="module")
def t(spark, sf001):
    return ShopTables(spark, sf001)


def test_revenue_breakdowns_add_up(t):
    total = orders.completed_order_values(t.orders, t.items).agg(F.sum("order_value")).first()[0]
    by_product = orders.product_sales(t.orders, t.items).join(t.products.select("product_id"), "product_id") \
        .agg(F.sum("revenue")).first()[0]
    by_customer = orders.customer_sales(t.orders, t.items).agg(F.sum("revenue")).first()[0]
    by_day = revenue.daily_sales(t.orders, t.items).agg(F.sum("revenue")).first()[0]
    assert total == by_product == by_customer == by_day


def test_new_and_returning_split_every_month(t):
    split = revenue.new_vs_returning_revenue(t.orders, t.items).groupBy("month").agg(F.sum("revenue").alias("r"))
    months = {r["month"] for r in split.collect()}
    sales_months = {r[0] for r in orders.completed_order_values(t.orders, t.items)
                    .select(F.trunc("order_date", "month")).distinct().collect()}
    assert months == sales_months


def test_index_zero_retention_is_100(t):
    zero = cohorts.cohort_retention(t.orders).filter("month_index = 0")
    assert {r["retention_pct"] for r in zero.collect()} == {100.0}


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def test_email_differing_in_case_passes_bronze_fails_silver(spark):
    c, p, o, i = shop(spark)
    # A made-up customer whose email matches customer 2 except for case.
    extra = _customers(spark, CUSTOMERS + [(6, "Bo", "Li", "BO@example.com", "Peru", "Cusco", None, "New")])
    assert quality.constraint_enforcement(extra, p, o, i).count() == 0
    dups = quality.duplicate_key_report({"stg_customers": staging.stg_customers(extra),
                                         "stg_products": staging.stg_products(p),
                                         "stg_orders": staging.stg_orders(o),
                                         "stg_order_items": staging.stg_order_items(i)}).collect()
    assert [(r["model"], r["column_name"], r["value"], r["occurrences"]) for r in dups] == \
           [("stg_customers", "email", "bo@example.com", 2)]


def test_null_emails_are_not_duplicates(spark):
    rows = [r[:3] + (None,) + r[4:] if r[0] in (4, 5) else r for r in CUSTOMERS]
    stg = staging.stg_customers(_customers(spark, rows))
    assert quality.null_rows(stg, "email").count() == 2
    assert quality.duplicate_values(stg, "email").count() == 0


def test_repeated_order_and_unknown_customer_are_rejected(spark):
    c, p, o, i = shop(spark)
    repeated = o.unionByName(o.filter("order_id = 1"))
    report = quality.constraint_enforcement(c, p, repeated, i).collect()
    assert [(r["rule"], r["value"], r["rows"]) for r in report] == [("unique", "1", 2)]
    stray = o.unionByName(spark.createDataFrame([(8, 99, dt.date(2024, 6, 3), "completed", "upi", D("0"))],
                                                schemas.ORDERS))
    orphans = quality.orphan_key_report(c, p, stray, i).collect()
    assert [(r["child_table"], r["child_key"], r["missing_value"]) for r in orphans] == [("shop_orders", 8, 99)]
    assert {r["rule"] for r in quality.constraint_enforcement(c, p, stray, i).collect()} == {"references"}


def test_pending_is_reported_and_null_status_passes(spark):
    rows = [r[:3] + ("pending",) + r[4:] if r[0] == 6 else r[:3] + (None,) + r[4:] if r[0] == 7 else r
            for r in ORDERS]
    o = spark.createDataFrame(rows, schemas.ORDERS)
    got = quality.unexpected_values(o, "order_status", schemas.ORDER_STATUSES).collect()
    assert [(r["order_status"], r["rows"]) for r in got] == [("pending", 1)]


def test_value_rules_flag_quantity_and_price(spark):
    c, p, o, i = shop(spark)
    bad = i.withColumn("quantity", F.when(F.col("order_item_id") == 1, 0).otherwise(F.col("quantity"))) \
        .withColumn("unit_price", F.when(F.col("order_item_id") == 2, D("-1.00")).otherwise(F.col("unit_price")))
    empty_feed = spark.createDataFrame([], schemas.ITEM_FEED)
    rules = Counter((r["rule"], r["row_id"]) for r in quality.rule_violations(c, p, bad, empty_feed).collect())
    assert rules == Counter({("quantity_positive", "1"): 1, ("price_nonnegative", "2"): 1})
    bronze = quality.constraint_enforcement(c, p, o, bad).collect()
    assert [(r["rule"], r["column_name"]) for r in bronze] == [("check", "quantity")]
    assert quality.rule_breaks(bad, F.col("quantity") > 0).count() == 1


def test_gold_checks_pass_on_clean_shop(spark):
    c, p, o, i = shop(spark)
    fct = marts.fct_orders(o, i)
    models = {"stg_customers": staging.stg_customers(c), "stg_products": staging.stg_products(p),
              "stg_orders": staging.stg_orders(o), "stg_order_items": staging.stg_order_items(i),
              "fct_orders": fct, "dim_customers": marts.dim_customers(c, o, i, "2024-06-30"),
              "dim_products": marts.dim_products(p, o, i), "customer_rfm": marts.customer_rfm(fct, "2024-06-30"),
              "customer_clv": marts.customer_clv(fct)}
    checks = quality.model_checks(models).collect()
    assert len(checks) == 31 and all(r["passed"] for r in checks)


def test_length_limits_in_one_pass(spark):
    c, p, o, i = shop(spark)
    # A made-up customer with a 101-character first name and a 51-character segment.
    long_rows = CUSTOMERS + [(9, "x" * 101, "Ok", "ok@example.com", "Peru", "Lima", None, "s" * 51)]
    cust = _customers(spark, long_rows)
    bronze = {(r["rule"], r["column_name"], r["rows"]) for r in
              quality.constraint_enforcement(cust, p, o, i).collect()}
    assert bronze == {("length", "first_name", 1), ("length", "customer_segment", 1)}
    empty_feed = spark.createDataFrame([], schemas.ITEM_FEED)
    rules = {(r["rule"], r["column_name"], r["row_id"]) for r in
             quality.rule_violations(cust, p, i, empty_feed).collect()}
    assert rules == {("max_length", "first_name", "9"), ("max_length", "customer_segment", "9")}
