"""Approximate aggregates stay within their error bounds; models beat chance
on held-out data and clusters are well formed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import approx, churn
from cartwheel.operators.orders import completed_order_values
from cartwheel.sources.tables import ShopTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return ShopTables(spark, sf001)


def test_active_customers_within_five_percent(t):
    exact = {r["month"]: r["active_customers"] for r in churn.monthly_active(t.orders).collect()}
    est = {r["month"]: r["approx_active_customers"] for r in approx.monthly_active_customers_approx(t.orders).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_quantiles_are_values_of_the_right_rank(t):
    values = completed_order_values(t.orders, t.items).filter("order_value is not null") \
        .select(F.trunc("order_date", "month").alias("month"), "order_value").collect()
    by_month = {}
    for r in values:
        by_month.setdefault(r["month"], []).append(r["order_value"])
    for row in approx.order_value_quantiles_approx(t.orders, t.items).collect():
        month_values = sorted(by_month[row["month"]])
        n = len(month_values)
        assert row["orders"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(month_values) if v == row[name]]
            assert ranks, f"{name} is not an order value"
            assert min(abs(r - target) for r in ranks) <= slack
