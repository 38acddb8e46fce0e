"""Physical plans use no Python per row, no cartesian products, no
single-partition window over customers or orders, and push filters down."""

from __future__ import annotations

import inspect

import pytest

from cartwheel.plans import jobs

SKIP = {"source_check", "silver_models", "model_set"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} uses {banned}"


@pytest.mark.parametrize("name", ["rfm_scores", "customer_rfm", "order_sequence", "country_spend_rank"])
def test_no_single_partition_window_over_customers(spark, sf0001, name):
    assert "SinglePartition" not in plan_text(getattr(jobs, name)(spark, sf0001))


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = formatted(spark, jobs.recent_daily_revenue(spark, sf0001))
    assert "EqualTo(order_status,completed)" in text
    assert "GreaterThanOrEqual(order_date," in text
    assert "ReadSchema: struct<order_id:bigint,order_date:date,order_status:string>" in text


def test_top_products_per_category_limits_before_shuffle(spark, sf0001):
    plan = plan_text(jobs.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan
