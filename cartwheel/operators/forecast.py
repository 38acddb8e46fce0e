"""Forecasting every buyer's revenue for the coming weeks.

Expected revenue is a buyer's order rate times the value of an order. Both are
shrunk towards those of all buyers, so that one early order doesn't promise
many. The total follows the season: revenue of the last weeks, changed as that of
known buyers changed at the same time a year before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.dates import as_date, days_between
from cartwheel.functions.money import CENTS_SUM
from cartwheel.functions.lineage import checkpoint

YEAR = 365


def _histories(sales: DataFrame, start: Column) -> DataFrame:
    """Completed orders, their revenue and the days since the first, per buyer before ``start``."""
    return sales.filter(F.col("order_date") < start).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        days_between(start, F.min("order_date")).alias("days"))


def _expected(prior_days: int, prior_orders: int) -> Column:
    """Revenue a day before the season counts. The first order made the buyer, so only later ones tell the rate."""
    rate = (F.col("orders") - 1 + prior_days * F.col("order_rate")) / (F.col("days") + prior_days)
    value = (F.col("revenue") + prior_orders * F.col("order_value")) / (F.col("orders") + prior_orders)
    return F.greatest(F.lit(0.0), rate * value)


def fit_revenue_model(sales: DataFrame, start: Column, days: int = 90, prior_days: int = 180,
                      prior_orders: int = 5) -> DataFrame:
    """One row that turns histories into revenue of the ``days`` from ``start`` on, learned from orders before it.

    ``order_rate`` and ``order_value`` are those of all buyers; a buyer's own
    count as much after ``prior_days`` days and ``prior_orders`` orders.
    ``scale`` brings the sum of all forecasts to the expected total. With less
    than a year and two such periods of sales, the season is taken as even.
    """
    def spent(first: int) -> Column:
        begin = F.date_sub(start, first)
        inside = (F.col("order_date") >= begin) & (F.col("order_date") < F.date_add(begin, days))
        return F.coalesce(F.sum(F.when(inside, F.col("revenue"))).cast("double"), F.lit(0.0))

    buyers = sales.filter(F.col("order_date") < start).groupBy("customer_id").agg(
        F.min("order_date").alias("first"), spent(days).alias("recent"), spent(YEAR).alias("year_ago"),
        spent(YEAR + days).alias("before_that"))
    # Forecasts are for those who have bought before, so new buyers of that time a year ago don't count.
    season = buyers.agg(
        F.sum("recent").alias("recent"), F.sum("before_that").alias("before_that"),
        F.sum(F.when(F.col("first") < F.date_sub(start, YEAR), F.col("year_ago"))).alias("year_ago"),
        days_between(start, F.min("first")).alias("known"))
    histories = _histories(sales, start)
    common = histories.agg(F.try_divide(F.sum(F.col("orders") - 1), F.sum("days")).alias("order_rate"),
                           F.try_divide(F.sum("revenue"), F.sum("orders")).alias("order_value"))
    raw = histories.join(F.broadcast(common)).agg(F.sum(_expected(prior_days, prior_orders)).alias("raw"))
    change = F.when(F.col("known") >= YEAR + days, F.try_divide("year_ago", "before_that"))
    scale = F.try_divide(F.col("recent") * F.coalesce(change, F.lit(1.0)), F.col("raw"))
    return season.join(common).join(raw).select(
        "order_rate", "order_value", F.greatest(F.lit(0.0), F.coalesce(scale, F.lit(0.0))).alias("scale"),
        F.lit(prior_days).alias("prior_days"), F.lit(prior_orders).alias("prior_orders"))


def forecast_revenue(sales: DataFrame, model: DataFrame, start: Column) -> DataFrame:
    """``customer_id`` and ``forecast`` for all buyers before ``start``, by a model of one row."""
    weights = model.select("prior_days", "prior_orders").first()
    return _histories(sales, start).join(F.broadcast(model.select("order_rate", "order_value", "scale"))).select(
        "customer_id", (_expected(*weights) * F.col("scale")).alias("forecast"))


def customer_revenue_forecast(fct: DataFrame, model_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Each buyer's expected revenue in the ``days`` from ``as_of`` on, and the same forecast made ``days`` earlier.

    ``fct`` is the order fact. Both models are stored as new tables in
    ``model_dir``, ``current`` and ``test``. ``test_forecast`` knows only orders
    before the test period; it and ``test_revenue``, what the buyer then spent,
    are NULL for those who had not bought by then. A shop without sales gives no rows.
    """
    spark, now = fct.sparkSession, as_date(as_of)
    test = F.date_sub(now, days)
    sales = checkpoint(fct.filter((F.col("order_status") == "completed") & (F.col("order_date") < now)).select(
        "customer_id", "order_date", F.col("order_revenue").alias("revenue")))
    found = {}
    for name, start in (("current", now), ("test", test)):
        fit_revenue_model(sales, start, days).write.parquet(f"{model_dir}/{name}")
        found[name] = forecast_revenue(sales, spark.read.parquet(f"{model_dir}/{name}"), start)
    spent = sales.filter(F.col("order_date") >= test).groupBy("customer_id").agg(F.sum("revenue").alias("_spent"))
    known = F.col("test_forecast").isNotNull()
    return (found["current"].join(found["test"].withColumnRenamed("forecast", "test_forecast"), "customer_id", "left")
            .join(spent, "customer_id", "left")
            .select("customer_id", "forecast", "test_forecast",
                    F.when(known, F.coalesce("_spent", F.lit(0))).cast(CENTS_SUM).alias("test_revenue")))
