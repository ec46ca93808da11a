"""Queries for the daily and product reports, served individually or for a full request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reports, requests, rollups
from tallyhouse.plans import etl, serving
from tallyhouse.queries.common import (
    DAILY_METRICS_SQL,
    PRODUCT_MEASURES_SQL,
    PRODUCT_METRICS_SQL,
    SALES_SQL,
    TRANSACTION_COLUMNS_SQL,
    load_sales,
    make_scratch_paths,
)
from tallyhouse.sources.tables import load_table

LATEST_DAYS_SQL = f"{DAILY_METRICS_SQL} ORDER BY date DESC NULLS LAST LIMIT 7"


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest seven days, answered from the stored daily metrics."""
    (path,) = make_scratch_paths(spark, etl.METRICS_DATASET)
    etl.write_daily_metrics(load_sales(spark, data_dir), path)
    return serving.serve_daily_report(spark, path).rows


EXTRACT_TOP_PRODUCTS_SQL = f"""
    SELECT product_id, {PRODUCT_MEASURES_SQL}
    FROM (SELECT * FROM {SALES_SQL} ORDER BY {TRANSACTION_COLUMNS_SQL} LIMIT 100)
    WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY total_revenue DESC, product_id LIMIT 10
"""


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the top ten products by revenue from a stored, deterministic extract of 100 sales."""
    (path,) = make_scratch_paths(spark, etl.EXTRACT_DATASET)
    etl.write_extract(load_sales(spark, data_dir), path, repeatable=True)
    return serving.serve_product_report(spark, path).rows


_PRODUCT_RANKING_SQL = f"""(
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INT) AS revenue_rank,
           *
    FROM ({PRODUCT_METRICS_SQL})
)"""

TOP_PRODUCTS_SQL = f"SELECT * FROM {_PRODUCT_RANKING_SQL} WHERE revenue_rank <= 10"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products across all sales, ranked by revenue."""
    return reports.rank_by_revenue(rollups.product_metrics(load_sales(spark, data_dir)))


DAYS_ABOVE_MEDIAN_SQL = f"""
    SELECT * FROM ({DAILY_METRICS_SQL})
    QUALIFY total_revenue >= quantile_disc(total_revenue, 0.5) OVER ()
"""


def days_above_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days at or above the median daily revenue."""
    return reports.filter_days_above_median(
        rollups.daily_metrics(load_sales(spark, data_dir))
    )


DAILY_RESPONSES_SQL = f"""
    SELECT request_id,
           CAST(row_number() OVER (request ORDER BY date DESC NULLS LAST) AS INT) AS row_position,
           days.*
    FROM report_requests JOIN ({DAILY_METRICS_SQL}) AS days
      ON min_revenue IS NULL OR (total_revenue >= min_revenue AND NOT isnan(min_revenue))
    WHERE report = 'daily'
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY row_position <= CASE WHEN day_count < 0 THEN count(*) OVER request + day_count
                                 ELSE coalesce(day_count, 7) END
"""


def answer_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged daily report requests."""
    daily_metrics = rollups.daily_metrics(load_sales(spark, data_dir))
    return requests.answer_daily_requests(
        load_table(spark, data_dir, "report_requests"), daily_metrics
    )


PRODUCT_RESPONSES_SQL = f"""
    SELECT request_id, ranking.*
    FROM report_requests JOIN {_PRODUCT_RANKING_SQL} AS ranking
      ON revenue_rank <= coalesce(top_n, 10)
    WHERE report = 'products'
"""


def answer_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all logged product report requests, using all sales."""
    request_log = load_table(spark, data_dir, "report_requests")
    return requests.answer_product_requests(
        request_log, rollups.product_metrics(load_sales(spark, data_dir))
    )
