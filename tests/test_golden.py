"""Hand-computed results on the tiny shop of ``tests.fixtures``."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cartwheel.operators import baskets, churn, clv, cohorts, gaps, marts, orders, reports, revenue, staging
from cartwheel.sources import schemas
from tests.fixtures import AS_OF, d, shop


@pytest.fixture(scope="module")
def tables(spark):
    return shop(spark)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_two_revenue_definitions(tables):
    _, _, o, i = tables
    values = by_key(orders.completed_order_values(o, i), "order_id")
    fct = by_key(marts.fct_orders(o, i), "order_id")
    assert values[1]["order_value"] == D("38.09")
    assert fct[1]["order_revenue"] == D("38.10")
    assert 5 not in values
    assert fct[5]["order_revenue"] == D("0.00") and fct[5]["order_total"] == D("1.00")
    assert fct[3]["order_total"] is None
    assert fct[4]["total_units"] == 3 and fct[4]["order_revenue"] == D("20.10")


def test_three_forward_values(tables):
    _, _, o, i = tables
    predicted = by_key(clv.clv_predicted(o, i), "customer_id")
    mart = by_key(marts.customer_clv(marts.fct_orders(o, i)), "customer_id")
    grown = by_key(clv.estimated_clv(o, i), "customer_id")
    assert predicted[1]["predicted_annual_clv"] == D("302.32")
    assert mart[1]["estimated_annual_clv"] == D("302.36")
    assert grown[1]["estimated_clv"] == pytest.approx(81.9785, abs=1e-4)
    assert predicted[2]["predicted_annual_clv"] == D("7336.50")
    assert mart[2]["estimated_annual_clv"] == D("7336.50")
    assert grown[2]["estimated_clv"] == pytest.approx(20.10)


def test_signup_cohorts_round_half_cent_up(tables):
    c, _, o, i = tables
    got = by_key(clv.clv_by_signup_cohort(c, o, i), "signup_month")
    jan = got[d("2024-01-01")]
    assert (jan["customers"], jan["cohort_total_revenue"], jan["avg_clv_per_customer"]) == (2, D("87.19"), D("43.60"))
    for month in ("2024-02-01", "2024-03-01", "2024-04-01"):
        row = got[d(month)]
        assert (row["customers"], row["cohort_total_revenue"], row["avg_clv_per_customer"]) == (1, None, None)


def test_churn_bounds_are_strict(tables):
    c, _, o, _ = tables
    got = {r["customer_id"]: r["churn_status"] for r in churn.churn_status(c, o, AS_OF).collect()}
    assert got == {1: "Churned", 2: "At Risk", 3: "Active", 4: "Never Purchased", 5: "Never Purchased"}


def test_problem_order_rate(tables):
    _, _, o, _ = tables
    got = {r["customer_id"]: r["problem_order_pct"] for r in churn.problem_order_rate(o).collect()}
    assert got == {4: 100.0, 2: 50.0}


def test_pairs_and_affinity(tables):
    _, p, o, i = tables
    pairs = baskets.product_pairs(i).collect()
    assert [(r[0], r[1], r[2]) for r in pairs] == [(1, 2, 3)]
    aff = baskets.product_affinity(i, o, p).collect()
    assert len(aff) == 1
    assert aff[0]["support"] == 0.4286 and aff[0]["confidence_a_to_b"] == 1.0
    assert (aff[0]["product_a_name"], aff[0]["product_b_name"]) == ("Lens cap", "Pan")


def test_headline_kpis(tables):
    _, _, o, i = tables
    r = revenue.headline_kpis(o, i).first()
    assert (r["total_orders"], r["total_customers"], r["total_revenue"], r["average_order_value"],
            r["avg_items_per_order"]) == (4, 2, D("87.19"), D("21.80"), D("2.25"))


def test_running_revenue(tables):
    _, _, o, i = tables
    rows = revenue.running_revenue(o, i).orderBy("order_date").collect()
    assert [r["running_total_revenue"] for r in rows] == [D("48.09"), D("67.09"), D("87.19")]
    assert [r["revenue_7d_moving_avg"] for r in rows] == [D("48.09"), D("33.55"), D("29.06")]


def test_order_sequence(tables):
    _, _, o, _ = tables
    rows = orders.order_sequence(o).filter("customer_id = 1").orderBy("order_sequence").collect()
    assert [r["order_id"] for r in rows] == [1, 2, 3]
    assert [r["days_since_previous_order"] for r in rows] == [None, 0, 81]


def test_new_vs_returning(tables):
    _, _, o, i = tables
    got = {(r["month"], r["customer_type"]): r["revenue"] for r in revenue.new_vs_returning_revenue(o, i).collect()}
    assert got == {(d("2024-01-01"), "New"): D("48.09"), (d("2024-03-01"), "Returning"): D("19.00"),
                   (d("2024-04-01"), "New"): D("20.10")}


def test_nothing_sold(spark, tables):
    _, _, o, i = tables
    none = o.filter("order_status <> 'completed'")
    summary = reports.revenue_summary(none, i).first()
    assert tuple(summary) == (0.0, 0, 0.0, 0)
    kpis = revenue.headline_kpis(none, i).first()
    assert tuple(kpis) == (0, 0, None, None, None)


def test_silver_cleaning(tables):
    c, p, _, _ = tables
    cust = by_key(staging.stg_customers(c), "customer_id")
    assert (cust[1]["first_name"], cust[1]["email"]) == ("Ada", "ada@example.com")
    prod = by_key(staging.stg_products(p), "product_id")
    assert prod[1]["unit_margin"] == D("4.05")


def test_limits_are_validated(tables):
    _, p, o, i = tables
    with pytest.raises(ValueError):
        reports.top_rfm_customers(o, i, AS_OF, limit=0)
    with pytest.raises(ValueError):
        reports.product_performance(o, i, p, limit=201)


def test_mart_scores_count_orders_without_lines(tables):
    _, _, o, i = tables
    got = by_key(marts.customer_rfm(marts.fct_orders(o, i), AS_OF), "customer_id")
    assert {k: (r["r_score"], r["f_score"], r["m_score"], r["rfm_segment"]) for k, r in got.items()} == {
        1: (1, 3, 3, "At Risk"), 2: (2, 1, 2, "Lost"), 3: (3, 2, 1, "Loyal Customers")}


def test_top_scored_customers_by_spend(tables):
    _, _, o, i = tables
    assert [r["customer_id"] for r in reports.top_rfm_customers(o, i, AS_OF, limit=1).collect()] == [1]


def test_ties_share_a_place_among_top_products(spark, tables):
    _, _, o, _ = tables
    products = spark.createDataFrame([(n, f"p{n}", "A") for n in range(1, 5)],
                                     "product_id long, product_name string, category string")
    items = spark.createDataFrame([(n, 1, n, 1, D(price), D("0")) for n, price in ((1, 10), (2, 10), (3, 5), (4, 1))],
                                  schemas.ORDER_ITEMS)
    top = revenue.top_products_per_category(o, items, products, n=2).collect()
    assert sorted((r["product_id"], r["category_rank"]) for r in top) == [(1, 1), (2, 1), (3, 2)]


def test_pair_lift(tables):
    _, p, o, i = tables
    top = baskets.basket_lift(i, o, p, min_count=1).first()
    assert (top["product_a"], top["product_b"], top["pair_count"]) == (1, 2, 3)
    assert (top["support"], top["confidence_a_to_b"], top["confidence_b_to_a"], top["lift"]) == (0.4286, 1.0, 0.75, 1.75)


def test_repeat_rate_waits_for_its_window(tables):
    _, _, o, _ = tables
    got = by_key(cohorts.repeat_purchase_rate(o), "cohort_month")
    assert tuple(got[d("2024-01-01")])[1:] == (1, 100.0, 100.0, 100.0)
    assert tuple(got[d("2024-04-01")])[1:] == (1, None, None, None)


def test_days_between_orders(tables):
    c, _, o, _ = tables
    got = by_key(gaps.customer_order_gaps(o, c), "customer_segment")
    assert got["VIP"]["gaps"] == 2
