"""Queries for the main ETL job, its stages and its metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import rollups
from tallyhouse.operators.enrich import enrich, with_local_date
from tallyhouse.operators.order_lines import transactions_from_order_lines
from tallyhouse.plans import capacity, etl
from tallyhouse.plans.audit import check_output_status
from tallyhouse.plans.daily_run import run_days
from tallyhouse.plans.generate import generate_table
from tallyhouse.queries.common import (
    DAILY_METRICS_SQL,
    DAY_MEASURES_SQL,
    IS_VALID_SQL,
    RUN_DATE,
    SALES_SQL,
    build_enriched_sql,
    load_batches,
    load_history,
    load_sales,
    make_scratch_paths,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.tables import load_table, get_table_path

SHOP_TIME_ZONE = "America/New_York"


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a synthetic table with the same row count as the history."""
    (path,) = make_scratch_paths(spark, "transactions")
    run_time = dt.datetime.combine(RUN_DATE, dt.time(), dt.UTC)
    row_count = load_history(spark, data_dir).count()
    return generate_table(spark, path, row_count, run_time, seed=0).table


ENRICHED_SALES_SQL = f"SELECT *, DATE '{RUN_DATE}' AS processing_date FROM {SALES_SQL}"


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid sales with profit, margin and processing date."""
    return enrich(load_history(spark, data_dir), RUN_DATE)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics straight from the raw table, without storing anything."""
    return rollups.daily_metrics(load_sales(spark, data_dir))


NET_REVENUE_SQL = """
    SELECT date, sum(greatest(CAST(revenue AS DOUBLE), 0)) AS gross_revenue,
           count(*) FILTER (revenue < 0) AS refund_count,
           sum(greatest(-CAST(revenue AS DOUBLE), 0)) AS refunded_revenue,
           sum(CAST(revenue AS DOUBLE)) AS net_revenue,
           refunded_revenue / nullif(gross_revenue, 0) AS refund_share
    FROM raw_transactions WHERE revenue != 0 AND NOT isnan(revenue) GROUP BY date
"""


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue before and after refunds."""
    return rollups.compute_net_revenue(load_history(spark, data_dir))


def etl_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole main job, publishing included, and return the stored daily metrics."""
    output_root, publish_root = make_scratch_paths(spark, "outputs", "published")
    etl.run_etl(
        spark,
        get_table_path(data_dir, "raw_transactions"),
        output_root,
        publish_root,
        RUN_DATE,
    )
    return read_table(spark, etl.get_output_paths(output_root)[etl.METRICS_DATASET])


def etl_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ETL job's sample extract of 100 enriched sales."""
    return etl.write_extract(
        load_sales(spark, data_dir), *make_scratch_paths(spark, etl.EXTRACT_DATASET)
    )


ROW_REDUCTION_SQL = f"""
    SELECT count(*) AS original_count,
           (SELECT count(*) FROM ({DAILY_METRICS_SQL})) AS metrics_count,
           100 * (1 - (SELECT count(*) FROM ({DAILY_METRICS_SQL})) / nullif(count(*), 0))
               AS reduction_pct
    FROM raw_transactions
"""


def etl_row_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage reduction in row count from the raw table to the daily rollup."""
    history = load_history(spark, data_dir)
    return rollups.compute_row_reduction(
        history, rollups.daily_metrics(enrich(history))
    )


VALID_SALE_COUNT_SQL = f"SELECT count(*) AS record_count FROM {SALES_SQL}"


def valid_sale_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid sales and log the elapsed time."""
    timed_count = capacity.time_valid_sale_count(load_history(spark, data_dir))
    return create_literal_df(
        spark, [(timed_count.record_count,)], "record_count bigint"
    )


SIZE_ESTIMATE_SQL = """
    SELECT count(*) AS record_count, count(*) * 1000 / 1048576 AS approx_size_mb
    FROM raw_transactions
"""


def table_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and estimated size, assuming 1,000 bytes per row."""
    return rollups.estimate_size(load_history(spark, data_dir))


def measured_storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uncompressed and compressed sizes of the raw table and the rollup in bytes."""
    return capacity.measure_storage(load_history(spark, data_dir))


LOCAL_DAY_METRICS_SQL = f"""
    SELECT strftime(timestamp AT TIME ZONE '{SHOP_TIME_ZONE}', '%Y-%m-%d') AS date,
           {DAY_MEASURES_SQL}
    FROM {SALES_SQL} GROUP BY 1
"""


def local_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics by the shop's local day, whatever date the till wrote."""
    return rollups.daily_metrics(
        with_local_date(load_sales(spark, data_dir), SHOP_TIME_ZONE)
    )


_ORDER_LINE_TRANSACTIONS_SQL = """(
    SELECT l_orderkey AS transaction_id, l_partkey AS product_id, o_custkey AS customer_id,
           l_extendedprice * (1 - l_discount) AS revenue,
           0.6 * l_quantity * p_retailprice AS cost,
           strftime(o_orderdate, '%Y-%m-%d') AS date
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
)"""

ORDER_LINE_METRICS_SQL = f"""
    SELECT date, {DAY_MEASURES_SQL} FROM {build_enriched_sql(_ORDER_LINE_TRANSACTIONS_SQL)} GROUP BY date
"""


def order_lines_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily metrics of an order system's lines."""
    tables = (
        load_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    sales = enrich(transactions_from_order_lines(*tables), RUN_DATE)
    return etl.write_daily_metrics(
        sales, *make_scratch_paths(spark, etl.METRICS_DATASET)
    )


RUN_REPORTS_SQL = f"""
    SELECT run_date,
           count(*) AS original_count,
           count(*) FILTER {IS_VALID_SQL} AS valid_count,
           count(DISTINCT [date]) FILTER {IS_VALID_SQL} AS metrics_count,
           least(100, valid_count) AS sample_count,
           100 * (1 - metrics_count / original_count) AS reduction_pct,
           'completed' AS etl_status
    FROM transaction_batches GROUP BY run_date
"""


def scheduled_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on each batch in order and report the status after each run."""
    return run_days(
        load_batches(spark, data_dir),
        *make_scratch_paths(spark, "warehouse", "published"),
    )


def output_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output status before, during and after an ETL run."""
    (output_root,) = make_scratch_paths(spark, "outputs")
    status_rows = []

    def record_status(stage: str) -> None:
        status_rows.append((stage, *check_output_status(spark, output_root)))

    def on_progress(step: str) -> None:
        if step == f"stored {etl.METRICS_DATASET}":
            record_status("metrics_written")

    record_status("before")
    source_path = get_table_path(data_dir, "raw_transactions")
    etl.run_etl(
        spark, source_path, output_root, run_date=RUN_DATE, on_progress=on_progress
    )
    record_status("after")
    schema = (
        "stage string, etl_status string, daily_metrics boolean, sample_data boolean"
    )
    return create_literal_df(spark, status_rows, schema)
