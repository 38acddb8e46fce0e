"""The revenue forecast holds on weeks that it has not seen."""

from __future__ import annotations

from datetime import date

from cartwheel.operators.forecast import customer_revenue_forecast
from cartwheel.plans import jobs

FACT = "customer_id long, order_date date, order_status string, order_revenue decimal(38,2)"


def test_forecast_beats_recent_revenue(spark, sf001, tmp_path):
    fct = jobs.fct_orders(spark, sf001)
    rows = customer_revenue_forecast(fct, str(tmp_path / "model")).collect()
    tested = [r for r in rows if r["test_forecast"] is not None]
    assert len(tested) >= 200 and min(r["forecast"] for r in rows) >= 0
    total = float(sum(r["test_revenue"] for r in tested))
    assert abs(sum(r["test_forecast"] for r in tested) - total) <= total / 3
    before = fct.filter("order_status = 'completed' and order_date >= date'2025-07-05' and order_date < date'2025-10-03'")
    recent = {r[0]: r[1] or 0 for r in before.groupBy("customer_id").agg({"order_revenue": "sum"}).collect()}

    def best_half(score):
        return sum(r["test_revenue"] for r in sorted(tested, key=lambda r: (-score(r), r["customer_id"]))[:len(tested) // 2])

    assert best_half(lambda r: r["test_forecast"]) > best_half(lambda r: recent.get(r["customer_id"], 0))


def test_new_buyers_missing_revenue_and_empty_shop(spark, tmp_path):
    fct = spark.createDataFrame([(1, date(2025, 1, 1), "completed", None), (2, date(2025, 12, 1), "completed", 5),
                                 (3, date(2025, 1, 1), "returned", 9)],
                                "customer_id long, order_date date, order_status string, order_revenue int")
    got = {r["customer_id"]: r for r in customer_revenue_forecast(fct, str(tmp_path / "few")).collect()}
    assert set(got) == {1, 2} and got[2]["test_revenue"] is None and got[1]["test_revenue"] == 0
    assert customer_revenue_forecast(spark.createDataFrame([], FACT), str(tmp_path / "none")).count() == 0
