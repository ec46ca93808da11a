"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.common import (
    CURRENT_DAILY_METRICS_SQL,
    IS_VALID_SQL,
    TRANSACTION_COLUMNS_SQL,
    UTC_TIME_SQL,
    build_enriched_sql,
    load_history,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import TABLE_SCHEMAS, get_table_path
from tallyhouse.streaming import corrections, intake, metrics, sessions
from tallyhouse.streaming.runtime import read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "raw_transactions"
) -> DataFrame:
    return read_stream(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


ENRICHED_CHANGES_SQL = f"""
    SELECT DISTINCT change_id, {TRANSACTION_COLUMNS_SQL}, profit, profit_margin,
           run_date AS processing_date
    FROM {build_enriched_sql("transaction_batches")}
"""


def stream_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream and return the valid changes, enriched and deduplicated."""
    root = create_scratch_folder(spark, "stream")
    changes = _read_table_stream(spark, data_dir, "transaction_batches")
    intake.start_enrichment(changes, root).awaitTermination()
    return intake.read_enriched(spark, root)


def stream_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed stream and return hourly counts of accepted and quarantined messages."""
    root = create_scratch_folder(spark, "stream")
    messages = _read_table_stream(spark, data_dir, "transaction_feed")
    intake.start_feed_validation(messages, root).awaitTermination()
    return intake.read_feed_outcomes(spark, root)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics as the stream keeps them."""
    root = create_scratch_folder(spark, "stream")
    metrics.start_daily_metrics(
        _read_table_stream(spark, data_dir), root
    ).awaitTermination()
    return metrics.read_daily_metrics(spark, root)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product ranking stream and return the top ten products."""
    root = create_scratch_folder(spark, "stream")
    metrics.start_top_products(
        _read_table_stream(spark, data_dir), root
    ).awaitTermination()
    return metrics.read_top_products(spark, root)


HOURLY_REVENUE_SQL = f"""
    SELECT date_trunc('hour', {UTC_TIME_SQL}) AT TIME ZONE 'UTC' AS hour_start,
           count(*) FILTER {IS_VALID_SQL} AS valid_count,
           count(*) - valid_count AS rejected_count,
           sum(CAST(revenue AS DOUBLE)) FILTER {IS_VALID_SQL} AS total_revenue,
           sum(CAST(revenue - cost AS DOUBLE)) FILTER ({IS_VALID_SQL} AND NOT isnan(cost))
               AS total_profit
    FROM raw_transactions WHERE timestamp IS NOT NULL GROUP BY 1
"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into revenue, profit and rejected row counts per event-time hour."""
    root = create_scratch_folder(spark, "stream")
    metrics.start_hourly_revenue(
        _read_table_stream(spark, data_dir), root
    ).awaitTermination()
    return metrics.read_hourly_revenue(spark, root)


CORRECTED_TOTALS_SQL = f"""
    SELECT date, total_revenue, total_profit, transaction_count FROM ({CURRENT_DAILY_METRICS_SQL})
"""


def stream_corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after applying all streamed corrections to the history."""
    root = create_scratch_folder(spark, "stream")
    history = load_history(spark, data_dir)
    changes = _read_table_stream(spark, data_dir, "transaction_batches")
    corrections.start_corrected_totals(history, changes, root).awaitTermination()
    return corrections.read_corrected_totals(spark, root)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sessionization stream and return the customer sessions."""
    root = create_scratch_folder(spark, "stream")
    sessions.start_sessions(
        _read_table_stream(spark, data_dir), root
    ).awaitTermination()
    return sessions.read_sessions(spark, root)
