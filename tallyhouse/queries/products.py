"""Queries for product-level sales analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, products, reports, rollups
from tallyhouse.queries.common import (
    DAILY_METRICS_SQL,
    PRODUCT_MEASURES_SQL,
    PRODUCT_METRICS_SQL,
    SALES_SQL,
    load_sales,
    make_scratch_paths,
)
from tallyhouse.sources.parquet import store_table


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit, transaction count and average margin per product."""
    return rollups.product_metrics(load_sales(spark, data_dir))


PRODUCT_DAILY_METRICS_SQL = f"""
    SELECT date, product_id, {PRODUCT_MEASURES_SQL}
    FROM {SALES_SQL} WHERE product_id IS NOT NULL GROUP BY date, product_id
"""


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return product metrics per date."""
    metrics = rollups.product_metrics(load_sales(spark, data_dir), within=["date"])
    return store_table(metrics, *make_scratch_paths(spark, "product_daily_metrics"))


TOP_PRODUCTS_PER_DAY_SQL = f"""
    SELECT sold.date,
           CAST(row_number() OVER (PARTITION BY sold.date
                                   ORDER BY sold.total_revenue DESC, product_id) AS INT)
               AS revenue_rank,
           product_id, sold.total_revenue, sold.transaction_count,
           sold.total_revenue / days.total_revenue AS day_share
    FROM ({PRODUCT_DAILY_METRICS_SQL}) AS sold
    JOIN ({DAILY_METRICS_SQL}) AS days ON sold.date IS NOT DISTINCT FROM days.date
    QUALIFY revenue_rank <= 10
"""


def top_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's top ten products by revenue, with their share of the daily total."""
    return reports.get_top_products_per_day(load_sales(spark, data_dir))


REVENUE_SHARE_SQL = f"""
    SELECT product_id, row_number() OVER best_first AS revenue_rank, total_revenue,
           total_revenue / sum(total_revenue) OVER () AS revenue_share,
           sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS cumulative_share
    FROM ({PRODUCT_METRICS_SQL}) WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
"""


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their individual and cumulative revenue shares."""
    return reports.compute_product_revenue_share(load_sales(spark, data_dir))


LOSS_MAKING_PRODUCTS_SQL = f"""
    SELECT product_id, count(*) AS costed_count, count(*) FILTER (profit < 0) AS loss_count,
           -sum(CAST(profit AS DOUBLE)) FILTER (profit < 0) AS total_loss,
           avg(profit_margin) AS avg_profit_margin,
           sum(CAST(profit AS DOUBLE)) / sum(CAST(revenue AS DOUBLE)) AS weighted_margin
    FROM {SALES_SQL} WHERE product_id IS NOT NULL AND profit IS NOT NULL
    GROUP BY product_id HAVING loss_count > 0
"""


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were sold below cost, with the total loss on those sales."""
    return products.find_loss_making_products(load_sales(spark, data_dir))


MARGIN_PERCENTILES_SQL = f"""
    SELECT product_id, count(*) AS costed_count,
           quantile_cont(profit_margin, 0.1) AS margin_p10,
           quantile_cont(profit_margin, 0.5) AS margin_p50,
           quantile_cont(profit_margin, 0.9) AS margin_p90
    FROM {SALES_SQL} WHERE product_id IS NOT NULL AND profit IS NOT NULL GROUP BY product_id
"""


def product_margin_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10th, 50th and 90th margin percentiles per product."""
    return products.compute_margin_percentiles(load_sales(spark, data_dir))


UNUSUAL_SALES_SQL = f"""
    SELECT transaction_id, product_id, customer_id, revenue, median_revenue,
           CAST(revenue AS DOUBLE) / CAST(median_revenue AS DOUBLE) AS times_median
    FROM {SALES_SQL} JOIN (
        SELECT product_id, quantile_disc(revenue, 0.5) AS median_revenue
        FROM {SALES_SQL} GROUP BY product_id
    ) USING (product_id)
    WHERE CAST(revenue AS DOUBLE) > 5 * CAST(median_revenue AS DOUBLE)
"""


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier sales whose revenue exceeds five times their product's median."""
    return products.find_outlier_sales(load_sales(spark, data_dir))


_BASKET_ITEMS_SQL = f"""(
    SELECT DISTINCT customer_id, timestamp, product_id FROM {SALES_SQL}
    WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL AND product_id IS NOT NULL
)"""

BOUGHT_TOGETHER_SQL = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {_BASKET_ITEMS_SQL}
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b,
           count(*) * (SELECT count(DISTINCT (customer_id, timestamp)) FROM items)
               / (a.baskets * b.baskets) AS lift
    FROM items AS a JOIN items AS b USING (customer_id, timestamp)
    WHERE a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets."""
    return baskets.find_frequent_pairs(load_sales(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
        FROM ({BOUGHT_TOGETHER_SQL})
        WHERE 20 * shared_baskets >= baskets_a + baskets_b - shared_baskets
    ),
    reached AS (
        SELECT DISTINCT product_id, product_id AS origin FROM {_BASKET_ITEMS_SQL}
        UNION
        SELECT other, origin FROM reached JOIN links USING (product_id) WHERE origin < other
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linking pairs frequently bought together."""
    return baskets.find_product_groups(load_sales(spark, data_dir))
