"""One job per analysis: each reads the stored tables of a data folder and
returns the operator's result as a lazy DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder holding
``customers.parquet``, ``products.parquet``, ``shop_orders.parquet``,
``order_items.parquet`` and the raw extracts ``order_feed.parquet`` and
``item_feed.parquet``. Keyword parameters carry the analysis defaults.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartwheel import DEFAULT_AS_OF
from cartwheel.operators import (active, approx, baskets, calendar, churn, clv, cohorts, dashboards, extracts, gaps,
                                 history, lines, marts, models, orders, people, profiles, quality, recommendations,
                                 reports, revenue, rfm, staging)
from cartwheel.functions.lineage import checkpoint
from cartwheel.sources import feeds
from cartwheel.sources.tables import ShopTables, table_path


def _t(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables(spark, root)


# Shared bases ---------------------------------------------------------------

def completed_order_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return orders.completed_order_values(t.orders, t.items)


def first_purchase_dates(spark: SparkSession, root: str) -> DataFrame:
    return orders.first_purchase_dates(_t(spark, root).orders)


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_sequence(_t(spark, root).orders)


# RFM and lifetime value -----------------------------------------------------

def rfm_values(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return rfm.rfm_values(t.orders, t.items, as_of)


def rfm_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return rfm.rfm_scores(t.orders, t.items, as_of)


def rfm_segment_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_scores(spark, root, as_of))


def clv_historical(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clv.clv_historical(t.orders, t.items)


def clv_predicted(spark: SparkSession, root: str, years=1) -> DataFrame:
    t = _t(spark, root)
    return clv.clv_predicted(t.orders, t.items, years)


def clv_by_signup_cohort(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clv.clv_by_signup_cohort(t.customers, t.orders, t.items)


# Cohorts and churn ----------------------------------------------------------

def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_activity(_t(spark, root).orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, root).orders)


def retention_matrix(spark: SparkSession, root: str, max_index: int = 12) -> DataFrame:
    return cohorts.retention_matrix(cohort_retention(spark, root), max_index)


def churn_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, at_risk_days: int = 45,
                 churn_days: int = 90) -> DataFrame:
    t = _t(spark, root)
    return churn.churn_status(t.customers, t.orders, as_of, at_risk_days, churn_days)


def problem_order_rate(spark: SparkSession, root: str) -> DataFrame:
    return churn.problem_order_rate(_t(spark, root).orders)


def monthly_active_change(spark: SparkSession, root: str) -> DataFrame:
    return churn.monthly_active_change(_t(spark, root).orders)


# Revenue KPIs -----------------------------------------------------------------

def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.headline_kpis(t.orders, t.items)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.revenue_by_category(t.orders, t.items, t.products)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.revenue_by_country(t.orders, t.items, t.customers)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_mix(_t(spark, root).orders)


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    return revenue.status_mix(_t(spark, root).orders)


def recent_daily_revenue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    t = _t(spark, root)
    return revenue.recent_daily_revenue(t.orders, t.items, as_of, days)


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.running_revenue(t.orders, t.items)


def country_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.country_spend_rank(t.orders, t.items, t.customers)


def top_products_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    t = _t(spark, root)
    return revenue.top_products_per_category(t.orders, t.items, t.products, n)


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return revenue.new_vs_returning_revenue(t.orders, t.items)


# Reports ------------------------------------------------------------------------

def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.revenue_summary(t.orders, t.items)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.monthly_revenue(t.orders, t.items)


def top_rfm_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    t = _t(spark, root)
    return reports.top_rfm_customers(t.orders, t.items, as_of, limit)


def top_estimated_clv(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    t = _t(spark, root)
    return reports.top_estimated_clv(t.orders, t.items, limit)


def product_performance(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    t = _t(spark, root)
    return reports.product_performance(t.orders, t.items, t.products, limit)


# Silver and Gold ----------------------------------------------------------------

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_customers(_t(spark, root).customers)


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_products(_t(spark, root).products)


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(_t(spark, root).orders)


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_order_items(_t(spark, root).items)


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return marts.fct_orders(t.orders, t.items)


def dim_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return marts.dim_customers(t.customers, t.orders, t.items, as_of)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return marts.dim_products(t.products, t.orders, t.items)


def customer_rfm(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.customer_rfm(fct_orders(spark, root), as_of)


def customer_clv(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_clv(fct_orders(spark, root))


# Dashboards -----------------------------------------------------------------------

def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.executive_kpis(fct_orders(spark, root))


def revenue_trend(spark: SparkSession, root: str, grain: str = "day", periods: int = 7) -> DataFrame:
    return dashboards.revenue_trend(fct_orders(spark, root), grain, periods)


def top_customers_by_clv(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return dashboards.top_customers_by_clv(customer_clv(spark, root), n)


def at_risk_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_days: int = 45) -> DataFrame:
    return dashboards.at_risk_customers(dim_customers(spark, root, as_of), min_days)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.category_sales(dim_products(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return dashboards.top_products(dim_products(spark, root), n)


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.product_margins(dim_products(spark, root))


def revenue_by_country_payment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dashboards.revenue_by_country_payment(marts.fct_orders(t.orders, t.items), t.customers)


# Raw extracts -------------------------------------------------------------------

def order_feed_conform(spark: SparkSession, root: str) -> DataFrame:
    return feeds.order_feed_conform(_t(spark, root).order_feed)


def item_feed_conform(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.item_feed_conform(t.item_feed, t.items)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return extracts.feed_quarantine(t.order_feed, t.item_feed, t.customers, t.products, t.orders)


def late_order_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return extracts.late_order_audit(t.order_feed, t.item_feed, t.orders)


def resent_order_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return extracts.resent_order_changes(t.order_feed, t.orders)


# Data quality -------------------------------------------------------------------

def silver_models(t: ShopTables) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(t.customers),
        "stg_products": staging.stg_products(t.products),
        "stg_orders": staging.stg_orders(t.orders),
        "stg_order_items": staging.stg_order_items(t.items),
    }


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_violations(silver_models(_t(spark, root)))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_report(silver_models(_t(spark, root)))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.orphan_key_report(t.customers, t.products, t.orders, t.items)


def unexpected_values_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return quality.unexpected_values_report(staging.stg_orders(t.orders), customer_rfm(spark, root, as_of))


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.rule_violations(t.customers, t.products, t.items, t.item_feed)


def constraint_enforcement(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.constraint_enforcement(t.customers, t.products, t.orders, t.items)


def model_set(t: ShopTables, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four Silver models and five Gold marts of a data folder."""
    models = silver_models(t)
    fct = checkpoint(marts.fct_orders(t.orders, t.items))
    models.update({
        "fct_orders": fct,
        "dim_customers": marts.dim_customers_from_fct(t.customers, fct, as_of),
        "dim_products": marts.dim_products(t.products, t.orders, t.items),
        "customer_rfm": marts.customer_rfm(fct, as_of),
        "customer_clv": marts.customer_clv(fct),
    })
    return models


def quality_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.model_checks(model_set(_t(spark, root), as_of))


def source_check(spark: SparkSession, root: str) -> DataFrame:
    sources = {}
    for name in quality.REQUIRED_SOURCE_COLUMNS:
        try:
            sources[name] = spark.read.parquet(table_path(root, name))
        except (PySparkException, Py4JJavaError):  # missing, unreadable or damaged
            sources[name] = None
    return quality.source_check(spark, sources)


def calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_dim_for(_t(spark, root).orders)


# Market baskets -------------------------------------------------------------------

def product_pairs(spark: SparkSession, root: str, min_count: int = 3, limit: int = 50) -> DataFrame:
    return baskets.product_pairs(_t(spark, root).items, min_count, limit)


def product_affinity(spark: SparkSession, root: str, min_count: int = 3, limit: int = 50) -> DataFrame:
    t = _t(spark, root)
    return baskets.product_affinity(t.items, t.orders, t.products, min_count, limit)


def category_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.category_pairs(t.items, t.products)


def frequent_product_sets(spark: SparkSession, root: str, min_share="0.0005", max_size: int = 4) -> DataFrame:
    return baskets.frequent_product_sets(_t(spark, root).items, min_share, max_size)


# Approximate, profile and learned ---------------------------------------------------

def monthly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.monthly_active_customers_approx(_t(spark, root).orders)


def order_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx.order_value_quantiles_approx(t.orders, t.items)


def customer_360(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return profiles.customer_360(t.customers, t.orders, t.items, as_of)


def churn_propensity_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            horizon_days: int = 90) -> DataFrame:
    t = _t(spark, root)
    return models.churn_propensity_scores(t.customers, t.orders, t.items, as_of, horizon_days)


def rfm_clusters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    t = _t(spark, root)
    return models.rfm_clusters(t.orders, t.items, as_of, k)


# Added analyses ---------------------------------------------------------------------

def basket_lift(spark: SparkSession, root: str, min_count: int = 3, limit: int = 50) -> DataFrame:
    t = _t(spark, root)
    return baskets.basket_lift(t.items, t.orders, t.products, min_count, limit)


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return gaps.customer_order_gaps(t.orders, t.customers)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(_t(spark, root).orders)


# Order lines ------------------------------------------------------------------------

def fct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lines.fct_order_lines(t.orders, t.items, t.customers, t.products)


def category_migration(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lines.category_migration(t.orders, t.items, t.products)


# People and their history -----------------------------------------------------------

def customer_deduplication(spark: SparkSession, root: str) -> DataFrame:
    return people.customer_deduplication(dim_customers(spark, root))


def customer_snapshots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.customer_snapshots(fct_orders(spark, root), as_of)


def rfm_segment_migration(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.rfm_segment_migration(fct_orders(spark, root), as_of)


def product_recommendations(spark: SparkSession, root: str, limit: int = 5, min_count: int = 3) -> DataFrame:
    t = _t(spark, root)
    return recommendations.product_recommendations(t.orders, t.items, t.products, limit, min_count)


def rolling_active_customers(spark: SparkSession, root: str, windows=(7, 30, 90, 365)) -> DataFrame:
    return active.rolling_active_customers(active.daily_buyers(_t(spark, root).orders), windows)
