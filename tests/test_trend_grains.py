"""Weekly and monthly revenue trends against DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from cartwheel.plans import jobs
from tests.helpers import assert_same_rows

TREND = """
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(line_revenue) AS rev FROM li GROUP BY order_id),
fct AS (SELECT o.order_date, COALESCE(p.rev, 0) AS rev FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id
        WHERE o.order_status = 'completed'),
d AS (SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS period, SUM(rev) AS revenue FROM fct GROUP BY 1),
w AS (SELECT period, revenue,
             CAST(SUM(revenue) OVER (ORDER BY period ROWS BETWEEN {back} PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS u,
             COUNT(revenue) OVER (ORDER BY period ROWS BETWEEN {back} PRECEDING AND CURRENT ROW) AS k FROM d)
SELECT period, CAST(revenue AS DECIMAL(38,2)),
       CAST(CAST((2 * u * 100 + k * 100) // (2 * k * 100) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) FROM w
"""


@pytest.mark.parametrize("grain,periods", [("week", 4), ("month", 3)])
def test_trend_grains(spark, sf001, duck001, grain, periods):
    df = jobs.revenue_trend(spark, sf001, grain=grain, periods=periods)
    expected = duck001.execute(TREND.format(grain=grain, back=periods - 1)).fetchall()
    assert_same_rows(df.collect(), expected)


def test_unknown_grain_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        jobs.revenue_trend(spark, sf001, grain="year")
