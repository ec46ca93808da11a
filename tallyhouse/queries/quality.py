"""Data quality checks for the transaction history, change batches and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality, rollups
from tallyhouse.operators.changes import deduplicate, compute_duplicate_overstatement
from tallyhouse.plans import intake
from tallyhouse.queries.common import (
    DAILY_METRICS_SQL,
    IS_VALID_SQL,
    PRODUCT_METRICS_SQL,
    SALES_SQL,
    UTC_DAY_SQL,
    load_batches,
    load_history,
    load_sales,
    make_scratch_paths,
)
from tallyhouse.sources.parquet import write_tables

REJECTED_ROWS_SQL = f"""
    SELECT *, CASE WHEN revenue = 0 THEN 'zero_revenue'
                   WHEN revenue < 0 THEN 'negative_revenue'
                   ELSE 'missing_revenue' END AS reason
    FROM raw_transactions WHERE {IS_VALID_SQL} IS NOT TRUE
"""


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return them with their rejection reason."""
    paths = make_scratch_paths(spark, "valid", "rejected")
    return intake.quarantine_invalid_rows(load_history(spark, data_dir), *paths)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({is_nan}) AS nan_count,
           count(DISTINCT {name}) FILTER (NOT {is_nan}) AS distinct_count,
           CAST(min({numeric_expr}) FILTER (NOT {is_nan}) AS DOUBLE) AS min_value,
           CAST(max({numeric_expr}) FILTER (NOT {is_nan}) AS DOUBLE) AS max_value
    FROM raw_transactions
    """
    for name, numeric_expr, is_nan in (
        ("transaction_id", "transaction_id", "false"),
        ("product_id", "product_id", "false"),
        ("customer_id", "customer_id", "false"),
        ("revenue", "revenue", "isnan(revenue)"),
        ("cost", "cost", "isnan(cost)"),
        ("timestamp", "epoch_us(timestamp) / 1e6", "false"),
        ("date", "NULL", "false"),
    )
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw table: null, NaN and distinct counts, and value range."""
    return quality.profile_columns(load_history(spark, data_dir))


DAILY_QUALITY_SQL = f"""
    SELECT date, count(*) AS row_count,
           count(*) FILTER ({IS_VALID_SQL} IS NOT TRUE) AS invalid_revenue,
           count(*) FILTER (cost IS NULL OR isnan(cost)) AS missing_cost,
           count(*) - count(transaction_id) AS missing_transaction_id,
           count(*) - count(product_id) AS missing_product,
           count(*) - count(customer_id) AS missing_customer,
           count(timestamp) FILTER (strftime({UTC_DAY_SQL}, '%Y-%m-%d') IS DISTINCT FROM date)
               AS date_mismatch,
           count(*) - count(DISTINCT whole_row) AS repeated_rows
    FROM raw_transactions AS whole_row GROUP BY date
"""


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw table per date."""
    return quality.compute_daily_quality_metrics(load_history(spark, data_dir))


DEDUPLICATED_SQL = """
    SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY timestamp DESC, isnan(revenue), revenue DESC, isnan(cost), cost DESC,
                 product_id DESC, customer_id DESC, date DESC
    )
    UNION ALL
    SELECT DISTINCT * FROM raw_transactions WHERE transaction_id IS NULL
"""


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per transaction."""
    return deduplicate(load_history(spark, data_dir))


OVERSTATEMENT_SQL = f"""
    SELECT date, count(reported) AS reported_count, count(kept) AS deduplicated_count,
           coalesce(sum(CAST(reported AS DOUBLE)), 0) AS reported_revenue,
           coalesce(sum(CAST(kept AS DOUBLE)), 0) AS deduplicated_revenue,
           reported_revenue - deduplicated_revenue AS overstated_revenue
    FROM (SELECT date, revenue AS reported FROM raw_transactions WHERE {IS_VALID_SQL}
          UNION ALL BY NAME
          SELECT date, revenue AS kept FROM ({DEDUPLICATED_SQL}) WHERE {IS_VALID_SQL})
    GROUP BY date
"""


def duplicate_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and re-sent rows overstate daily sale counts and revenue."""
    return compute_duplicate_overstatement(load_history(spark, data_dir))


RECONCILIATION_SQL = f"""
    WITH totals AS (
        SELECT dataset, count(parts.dataset) AS record_count,
               coalesce(sum(total_revenue), 0) AS total_revenue,
               coalesce(sum(total_profit), 0) AS total_profit,
               CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS transaction_count
        FROM (VALUES ('enriched'), ('daily_metrics'), ('product_metrics')) AS names (dataset)
        LEFT JOIN (
            SELECT 'daily_metrics' AS dataset, total_revenue, total_profit, transaction_count
            FROM ({DAILY_METRICS_SQL})
            UNION ALL
            SELECT 'product_metrics', total_revenue, total_profit, transaction_count
            FROM ({PRODUCT_METRICS_SQL})
            UNION ALL
            SELECT 'enriched', revenue, profit, CAST(transaction_id IS NOT NULL AS INT)
            FROM {SALES_SQL}
        ) AS parts USING (dataset)
        GROUP BY dataset
    )
    SELECT totals.*,
           totals.transaction_count = sales.transaction_count
           AND abs(totals.total_revenue - sales.total_revenue) <= 1e-6 * abs(sales.total_revenue)
           AND abs(totals.total_profit - sales.total_profit) <= 1e-6 * abs(sales.total_profit)
               AS balanced
    FROM totals JOIN totals AS sales ON sales.dataset = 'enriched'
"""


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily and product rollups against their source sales."""
    sales = load_sales(spark, data_dir)
    daily_path, product_path = make_scratch_paths(
        spark, "daily_metrics", "product_metrics"
    )
    daily_metrics, product_metrics = write_tables(
        {
            daily_path: rollups.daily_metrics(sales),
            product_path: rollups.product_metrics(sales),
        }
    )
    return quality.reconcile(
        sales, {"daily_metrics": daily_metrics, "product_metrics": product_metrics}
    )


ID_GAPS_SQL = """
    SELECT before + 1 AS first_missing, id - 1 AS last_missing, id - before - 1 AS missing_count
    FROM (SELECT transaction_id AS id, lag(transaction_id) OVER (ORDER BY transaction_id) AS before
          FROM (SELECT DISTINCT transaction_id FROM raw_transactions)
          WHERE transaction_id IS NOT NULL)
    WHERE before + 1 < id
"""


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction ID sequence."""
    return quality.find_id_gaps(load_history(spark, data_dir))


BATCH_LATENESS_SQL = f"""
    SELECT run_date, CAST(run_date - {UTC_DAY_SQL} - 1 AS INT) AS days_late,
           count(*) AS change_count,
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM raw_transactions))
               AS known_count,
           coalesce(sum(CAST(revenue AS DOUBLE)) FILTER {IS_VALID_SQL}, 0) AS total_revenue
    FROM (SELECT DISTINCT * FROM transaction_batches) GROUP BY 1, 2
"""


def batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's changes by how many days late they arrived."""
    return quality.compute_batch_lateness(
        load_batches(spark, data_dir), load_history(spark, data_dir)
    )


REVENUE_DRIFT_SQL = f"""
    WITH runs AS (SELECT run_date, revenue FROM transaction_batches WHERE {IS_VALID_SQL}),
    past AS (SELECT revenue FROM raw_transactions WHERE {IS_VALID_SQL}),
    pooled AS (
        SELECT run_date, revenue, 1 AS in_run, 0 AS in_past FROM runs
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT run_date) FROM runs)), revenue, 0, 1 FROM past
    ),
    distances AS (
        SELECT *, abs(sum(in_run) OVER up_to / sum(in_run) OVER run
                      - sum(in_past) OVER up_to / nullif(sum(in_past) OVER run, 0)) AS distance
        FROM pooled WINDOW run AS (PARTITION BY run_date), up_to AS (run ORDER BY revenue)
    )
    SELECT run_date, count(*) FILTER (in_run = 1) AS valid_count,
           avg(CAST(revenue AS DOUBLE)) FILTER (in_run = 1) AS mean_revenue,
           avg(CAST(revenue AS DOUBLE)) FILTER (in_past = 1) AS history_mean_revenue,
           max(distance) AS ks_distance
    FROM distances GROUP BY run_date
"""


def batch_revenue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each run's revenue distribution relative to the history."""
    return quality.compute_revenue_drift(
        load_batches(spark, data_dir), load_history(spark, data_dir)
    )
