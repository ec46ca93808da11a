"""Queries for time series analysis of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import periods, trends
from tallyhouse.queries.common import DATED_SALES_SQL, DAY_MEASURES_SQL, load_sales

_CALENDAR_SQL = f"""(
    SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE)
               AS sale_day
    FROM {DATED_SALES_SQL}
)"""

_REVENUE_SERIES_SQL = f"""(
    SELECT sale_day, coalesce(sum(CAST(revenue AS DOUBLE)), 0) AS total_revenue
    FROM {_CALENDAR_SQL} LEFT JOIN {DATED_SALES_SQL} USING (sale_day) GROUP BY sale_day
)"""

PERIOD_METRICS_SQL = f"""
    SELECT grain, CAST(date_trunc(nullif(grain, 'all'), sale_day) AS DATE) AS period_start,
           {DAY_MEASURES_SQL}
    FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM {DATED_SALES_SQL})
    GROUP BY 1, 2
"""


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollup's metrics per week, per month and overall."""
    return periods.compute_period_metrics(load_sales(spark, data_dir))


TRAILING_WEEK_SQL = f"""
    SELECT calendar.sale_day, {DAY_MEASURES_SQL}
    FROM {_CALENDAR_SQL} AS calendar LEFT JOIN {DATED_SALES_SQL} AS sales
      ON sales.sale_day BETWEEN calendar.sale_day - 6 AND calendar.sale_day
    GROUP BY calendar.sale_day
"""


def trailing_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over a rolling seven-day window ending on each calendar day."""
    return periods.compute_trailing_metrics(load_sales(spark, data_dir), days=7)


REVENUE_TREND_SQL = f"""
    SELECT *,
           total_revenue / nullif(lag(total_revenue, 1) OVER calendar, 0) AS day_ratio,
           total_revenue / nullif(lag(total_revenue, 7) OVER calendar, 0) AS week_ratio,
           sum(total_revenue) OVER (PARTITION BY date_trunc('month', sale_day) ORDER BY sale_day)
               AS month_to_date_revenue,
           sum(total_revenue) OVER calendar AS running_revenue
    FROM {_REVENUE_SERIES_SQL} WINDOW calendar AS (ORDER BY sale_day)
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with growth ratios and running totals."""
    return trends.compute_revenue_trend(load_sales(spark, data_dir))


REVENUE_ANOMALIES_SQL = f"""
    SELECT today.sale_day, today.total_revenue, median(earlier.total_revenue) AS expected_revenue,
           CASE WHEN today.total_revenue < 0.5 * expected_revenue THEN 'low'
                WHEN today.total_revenue > 1.5 * expected_revenue THEN 'high'
                ELSE 'normal' END AS verdict
    FROM {_REVENUE_SERIES_SQL} AS today JOIN {_REVENUE_SERIES_SQL} AS earlier
      ON today.sale_day - earlier.sale_day IN (7, 14, 21, 28)
    GROUP BY 1, 2 HAVING count(*) = 4
"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily revenue anomalies against the same-weekday median of the previous four weeks."""
    return trends.detect_revenue_anomalies(load_sales(spark, data_dir))
