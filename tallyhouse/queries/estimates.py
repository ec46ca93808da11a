"""Approximate queries that use sketches and sampling to reduce cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sampling, sketches
from tallyhouse.queries.common import load_sales, make_scratch_paths
from tallyhouse.sources.parquet import store_table


def approx_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics with estimated distinct products and customers."""
    return sketches.estimate_daily_metrics(load_sales(spark, data_dir))


def approx_period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week, month and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_customer_sketches(load_sales(spark, data_dir))
    return sketches.estimate_period_customers(
        store_table(daily_sketches, *make_scratch_paths(spark, "customer_sketches"))
    )


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale revenue for each date."""
    return sketches.estimate_revenue_percentiles(load_sales(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products and customers with at least 0.5% of all sales."""
    return sketches.find_heavy_hitters(load_sales(spark, data_dir))


def random_extract_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, uniform random sample of 100 enriched sales per date."""
    return sampling.sample_rows_per_day(load_sales(spark, data_dir))


def sampled_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's sale count and revenue from a 10% random sample."""
    return sampling.estimate_product_revenue(load_sales(spark, data_dir))
