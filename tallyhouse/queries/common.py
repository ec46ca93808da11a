"""Dates, input loaders and SQL fragments shared by the queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.enrich import enrich
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import load_table

# The as-of date for the queries, and the first day held out from model training.
RUN_DATE = dt.date(2024, 2, 1)
HOLDOUT_START = RUN_DATE - dt.timedelta(weeks=4)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transactions, including invalid rows."""
    return load_table(spark, data_dir, "raw_transactions")


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change batches received by the daily runs."""
    return load_table(spark, data_dir, "transaction_batches")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich the valid sales from the transaction history."""
    return enrich(load_history(spark, data_dir), RUN_DATE)


def make_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Create a scratch directory and return a path in it for each name, without creating those."""
    scratch_dir = create_scratch_folder(spark, "query")
    return [files.join(scratch_dir, name) for name in names]


TRANSACTION_COLUMNS_SQL = (
    "transaction_id, product_id, customer_id, revenue, cost, timestamp, date"
)

IS_VALID_SQL = "(revenue > 0 AND NOT isnan(revenue))"

PARSED_DATE_SQL = r"CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END"

UTC_TIME_SQL = "make_timestamp(epoch_us(timestamp))"

UTC_DAY_SQL = f"CAST({UTC_TIME_SQL} AS DATE)"

DAY_MEASURES_SQL = """
    sum(CAST(revenue AS DOUBLE)) AS total_revenue,
    sum(CAST(profit AS DOUBLE)) AS total_profit,
    avg(profit_margin) AS avg_profit_margin,
    count(transaction_id) AS transaction_count,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT customer_id) AS unique_customers
"""

PRODUCT_MEASURES_SQL = """
    coalesce(sum(CAST(revenue AS DOUBLE)), 0) AS total_revenue,
    coalesce(sum(CAST(profit AS DOUBLE)), 0) AS total_profit,
    count(transaction_id) AS transaction_count,
    avg(profit_margin) AS avg_profit_margin
"""


def build_enriched_sql(transactions: str) -> str:
    """Build a subquery selecting the valid rows of a table or subquery, with profit and margin."""
    return f"""(
        SELECT *, CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) AS profit_margin
        FROM (
            SELECT *, CASE WHEN NOT isnan(cost) THEN revenue - cost END AS profit
            FROM {transactions} WHERE {IS_VALID_SQL}
        )
    )"""


SALES_SQL = build_enriched_sql("raw_transactions")

DATED_SALES_SQL = f"""(
    SELECT * FROM (SELECT *, {PARSED_DATE_SQL} AS sale_day FROM {SALES_SQL})
    WHERE sale_day IS NOT NULL
)"""

DAILY_METRICS_SQL = f"SELECT date, {DAY_MEASURES_SQL} FROM {SALES_SQL} GROUP BY date"

PRODUCT_METRICS_SQL = f"""
    SELECT product_id, {PRODUCT_MEASURES_SQL}
    FROM {SALES_SQL} WHERE product_id IS NOT NULL GROUP BY product_id
"""


def build_latest_versions_sql(changes: str) -> str:
    """Build a query merging the history with each sale's latest change in a table or subquery."""
    return f"""
        SELECT {TRANSACTION_COLUMNS_SQL}, CAST(NULL AS BIGINT) AS change_id
        FROM raw_transactions ANTI JOIN {changes} USING (transaction_id)
        UNION ALL
        SELECT {TRANSACTION_COLUMNS_SQL}, change_id
        FROM {changes} WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC) = 1
    """


CURRENT_VERSIONS_SQL = build_latest_versions_sql("transaction_batches")

CURRENT_DAILY_METRICS_SQL = f"""
    SELECT date, {DAY_MEASURES_SQL} FROM {build_enriched_sql(f"({CURRENT_VERSIONS_SQL})")} GROUP BY date
"""
