"""Customer analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers, rollups, sessions
from tallyhouse.queries.common import (
    DATED_SALES_SQL,
    PRODUCT_MEASURES_SQL,
    RUN_DATE,
    SALES_SQL,
    UTC_DAY_SQL,
    load_sales,
)

_TIMESTAMPED_SALES_SQL = f"""(
    SELECT * FROM {SALES_SQL} WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
)"""

CUSTOMER_METRICS_SQL = f"""
    SELECT customer_id, {PRODUCT_MEASURES_SQL}, count(DISTINCT product_id) AS unique_products,
           min(timestamp) AS first_sale, max(timestamp) AS last_sale
    FROM {SALES_SQL} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margin, distinct products and first and last sale per customer."""
    return rollups.compute_customer_metrics(load_sales(spark, data_dir))


NEW_AND_RETURNING_SQL = f"""
    SELECT *, CAST(sum(new_customers) OVER (ORDER BY sale_day) AS BIGINT) AS customers_to_date
    FROM (
        SELECT sale_day,
               count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
               count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
               coalesce(sum(CAST(revenue AS DOUBLE)) FILTER (is_new), 0) AS new_revenue,
               coalesce(sum(CAST(revenue AS DOUBLE)) FILTER (NOT is_new), 0) AS returning_revenue
        FROM (SELECT *, sale_day = min(sale_day) OVER (PARTITION BY customer_id) AS is_new
              FROM {DATED_SALES_SQL} WHERE customer_id IS NOT NULL)
        GROUP BY sale_day
    )
"""


def new_and_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and revenue for new and returning customers."""
    return customers.new_and_returning(load_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH monthly AS (
        SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM (SELECT *, CAST(date_trunc('month', {UTC_DAY_SQL}) AS DATE) AS month
              FROM {_TIMESTAMPED_SALES_SQL})
    ),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM monthly GROUP BY 1)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
           size AS cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / size AS retention, sum(CAST(revenue AS DOUBLE)) AS total_revenue
    FROM monthly JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort, defined by month of first purchase."""
    return customers.cohort_retention(load_sales(spark, data_dir))


RFM_SCORES_SQL = f"""
    SELECT *,
           CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
               AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY checkout_count) - 1) // count(*) OVER () AS INT)
               AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INT)
               AS revenue_score
    FROM (
        SELECT customer_id, CAST(DATE '{RUN_DATE}' - max({UTC_DAY_SQL}) AS INT) AS recency_days,
               count(DISTINCT timestamp) AS checkout_count,
               sum(CAST(revenue AS DOUBLE)) AS total_revenue
        FROM {_TIMESTAMPED_SALES_SQL} GROUP BY customer_id
    )
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(load_sales(spark, data_dir), RUN_DATE)


PURCHASE_HISTORY_SQL = f"""
    SELECT customer_id, row_number() OVER history AS checkout_number, timestamp AS checkout_time,
           count(*) AS line_count, sum(CAST(revenue AS DOUBLE)) AS checkout_revenue,
           sum(checkout_revenue) OVER history AS running_revenue,
           (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER history) / 1e6
               AS seconds_since_previous
    FROM {_TIMESTAMPED_SALES_SQL} GROUP BY customer_id, timestamp
    WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp)
"""


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checkout, numbered chronologically for each customer."""
    return customers.purchase_history(load_sales(spark, data_dir))


SESSIONS_SQL = f"""
    SELECT customer_id, min(checkout_time) AS first_sale, max(checkout_time) AS last_sale,
           CAST(sum(line_count) AS BIGINT) AS line_count, sum(checkout_revenue) AS total_revenue
    FROM (
        SELECT *, sum(CASE WHEN seconds_since_previous > 1800 THEN 1 ELSE 0 END)
                      OVER (PARTITION BY customer_id ORDER BY checkout_time) AS session
        FROM ({PURCHASE_HISTORY_SQL})
    )
    GROUP BY customer_id, session
"""


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's sales using a 30-minute inactivity gap."""
    return sessions.sessionize_sales(load_sales(spark, data_dir))
