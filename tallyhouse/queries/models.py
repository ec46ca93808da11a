"""Queries for the ML models. Predictions cover the holdout period, the last four weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.days import utc_day_start
from tallyhouse.models import (
    costs,
    forecasts,
    margin_mix,
    recommendations,
    repeat_purchase,
)
from tallyhouse.models.segments import segment_customers
from tallyhouse.operators.customers import rfm_metrics
from tallyhouse.operators.enrich import filter_valid_sales
from tallyhouse.queries.common import HOLDOUT_START, RUN_DATE, load_history, load_sales


def mix_adjusted_daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily margins adjusted for product mix."""
    return margin_mix.compute_mix_adjusted_margins(load_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five RFM (recency, frequency, monetary value) segments."""
    return segment_customers(rfm_metrics(load_sales(spark, data_dir), RUN_DATE))


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual revenue for each day in the holdout period."""
    return forecasts.forecast_daily_revenue(load_sales(spark, data_dir), HOLDOUT_START)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual sale counts per product for the holdout period."""
    return forecasts.forecast_product_demand(load_sales(spark, data_dir), HOLDOUT_START)


def estimate_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs for sales that have a missing cost or fall in the holdout period."""
    return costs.estimate_costs_after(
        filter_valid_sales(load_history(spark, data_dir)), HOLDOUT_START
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the holdout period."""
    return repeat_purchase.predict_repeat_purchase(
        load_sales(spark, data_dir), HOLDOUT_START
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, training on pre-holdout sales."""
    training_sales = load_sales(spark, data_dir).filter(
        col("timestamp") < utc_day_start(HOLDOUT_START)
    )
    return recommendations.recommend_products(training_sales)
