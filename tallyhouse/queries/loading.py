"""Queries for batch and feed ingestion, incremental updates and snapshot publishing."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.changes import (
    apply_changes,
    recompute_daily_metrics,
    find_restatements,
    transactions_as_of,
)
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.rollups import daily_metrics, compute_control_totals
from tallyhouse.plans import erasure, refresh
from tallyhouse.plans.daily_run import backfill_snapshots
from tallyhouse.plans.etl import METRICS_DATASET, get_output_paths, run_etl
from tallyhouse.plans.intake import ingest_feed
from tallyhouse.plans.upsert import TransactionStore, merge_runs
from tallyhouse.queries.common import (
    CURRENT_DAILY_METRICS_SQL,
    DAILY_METRICS_SQL,
    DAY_MEASURES_SQL,
    IS_VALID_SQL,
    PARSED_DATE_SQL,
    RUN_DATE,
    build_enriched_sql,
    load_batches,
    load_history,
    make_scratch_paths,
    build_latest_versions_sql,
)
from tallyhouse.schemas import DAILY_METRICS, TRANSACTION_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import day_folders, snapshots
from tallyhouse.sources.batches import filter_by_run_date
from tallyhouse.sources.parquet import read_table, write_table
from tallyhouse.sources.tables import load_table

REFRESH_DATES = ("2023-10-08", "2023-11-07", "2023-12-25", "2024-01-31", "2024-02-01")
EARLIER_RUN = dt.date(2024, 2, 5)

METRICS_PER_RUN_SQL = f"""
    SELECT run_date, date, {DAY_MEASURES_SQL}
    FROM {build_enriched_sql("transaction_batches")} GROUP BY run_date, date
"""


def publish_dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every run's outputs, the latest run's twice, and read all daily metrics back."""
    (publish_root,) = make_scratch_paths(spark, "published")
    batches = load_batches(spark, data_dir)
    for latest_run_date in backfill_snapshots(batches, publish_root)[-1:]:
        backfill_snapshots(filter_by_run_date(batches, latest_run_date), publish_root)
    return snapshots.read_snapshots(spark, publish_root, METRICS_DATASET, DAILY_METRICS)


RESTATEMENTS_SQL = f"""
    SELECT coalesce(old.date, new.date) AS date,
           CASE WHEN old.transaction_count IS NULL THEN 'added'
                WHEN new.transaction_count IS NULL THEN 'removed'
                WHEN old.transaction_count != new.transaction_count
                     OR abs(old.total_revenue - new.total_revenue) > 0.005 THEN 'changed'
           END AS change_kind,
           old.total_revenue AS old_revenue, new.total_revenue AS new_revenue,
           old.transaction_count AS old_count, new.transaction_count AS new_count
    FROM ({DAILY_METRICS_SQL}) AS old
    FULL JOIN ({CURRENT_DAILY_METRICS_SQL}) AS new ON old.date IS NOT DISTINCT FROM new.date
    WHERE change_kind IS NOT NULL
"""


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates that differ between snapshots taken before and after applying the batches."""
    (publish_root,) = make_scratch_paths(spark, "published")

    def publish_and_read(metrics: DataFrame, run_date: dt.date) -> DataFrame:
        return read_table(
            spark,
            snapshots.publish_snapshot(
                metrics, publish_root, METRICS_DATASET, run_date
            ),
        )

    history = load_history(spark, data_dir)
    batches = load_batches(spark, data_dir)
    old = publish_and_read(daily_metrics(enrich(history)), RUN_DATE)
    new = publish_and_read(
        recompute_daily_metrics(old, history, batches), RUN_DATE + dt.timedelta(days=7)
    )
    return find_restatements(old, new)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics stored by day, after the days that the batches touch were replaced."""
    (metrics_path,) = make_scratch_paths(spark, METRICS_DATASET)
    history = load_history(spark, data_dir)
    refresh.store_metrics_by_day(history, metrics_path)
    refresh.refresh_changed_days(history, load_batches(spark, data_dir), metrics_path)
    return read_table(spark, metrics_path, DAILY_METRICS)


PARTLY_REFRESHED_METRICS_SQL = f"""
    SELECT * FROM ({DAILY_METRICS_SQL}) WHERE (date IN {REFRESH_DATES}) IS NOT TRUE
    UNION ALL SELECT * FROM ({CURRENT_DAILY_METRICS_SQL}) WHERE date IN {REFRESH_DATES}
"""


def refresh_named_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metrics after recomputing ``REFRESH_DATES`` from updated day partitions."""
    metrics_path, transactions_path = make_scratch_paths(
        spark, METRICS_DATASET, "transactions"
    )
    history = load_history(spark, data_dir)
    updated_history = apply_changes(history, load_batches(spark, data_dir))
    setup_tasks = [
        partial(refresh.store_metrics_by_day, history, metrics_path),
        partial(day_folders.append_load, updated_history, transactions_path, "updated"),
    ]
    run_concurrently(spark, setup_tasks)
    refresh.refresh_days(
        day_folders.read_day_partitions(spark, transactions_path),
        metrics_path,
        REFRESH_DATES,
    )
    return read_table(spark, metrics_path, DAILY_METRICS)


EARLIER_VERSIONS_SQL = build_latest_versions_sql(
    f"(SELECT * FROM transaction_batches WHERE run_date <= '{EARLIER_RUN}')"
)


def transactions_as_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table as of the end of the 2024-02-05 run."""
    history = load_history(spark, data_dir)
    batches = load_batches(spark, data_dir)
    return transactions_as_of(history, batches, EARLIER_RUN)


ERASED_TRANSACTIONS_SQL = """
    SELECT * REPLACE (
        CASE WHEN customer_id IN (SELECT customer_id FROM transaction_batches WHERE revenue = 0)
             THEN NULL ELSE customer_id END AS customer_id
    )
    FROM raw_transactions
"""


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL twice, erase the IDs of customers with a voided sale, and return the history."""
    paths = transactions_path, _, _ = make_scratch_paths(
        spark, "transactions", "outputs", "published"
    )
    write_table(load_history(spark, data_dir), transactions_path)
    for run_date in (RUN_DATE, RUN_DATE + dt.timedelta(days=1)):
        run_etl(spark, *paths, run_date)
    erasure.erase_customers(
        *paths, load_batches(spark, data_dir).filter("abs(revenue) = 0")
    )
    return read_table(spark, transactions_path)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's batch in order and return the stored transaction table."""
    table_path, quarantine_path = make_scratch_paths(spark, "transactions", "set_aside")
    store = TransactionStore(spark, table_path)
    store.load(load_history(spark, data_dir))
    merge_runs(store, load_batches(spark, data_dir), quarantine_path)
    store.compact()
    return store.read()


DAY_PARTITION_TOTALS_SQL = f"""
    SELECT CASE WHEN {PARSED_DATE_SQL} IS NULL THEN 'unknown' ELSE date END AS day_folder,
           count(*) AS record_count,
           count(*) FILTER {IS_VALID_SQL} AS valid_count,
           coalesce(sum(CAST(revenue AS DOUBLE)) FILTER {IS_VALID_SQL}, 0) AS total_revenue
    FROM (SELECT date, revenue FROM raw_transactions
          UNION ALL SELECT date, revenue FROM transaction_batches)
    GROUP BY 1
"""


def load_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and all runs, replay the latest, and return control totals per partition."""
    (table_path,) = make_scratch_paths(spark, "transactions")
    batches = load_batches(spark, data_dir)
    day_folders.append_load(load_history(spark, data_dir), table_path, "history")
    for latest_run_date in day_folders.append_runs(batches, table_path)[-1:]:
        day_folders.append_runs(
            filter_by_run_date(batches, latest_run_date), table_path
        )
    return compute_control_totals(
        day_folders.read_day_partitions(spark, table_path), "day_folder"
    )


def compact_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals and file counts per day partition after all loads and compaction."""
    (table_path,) = make_scratch_paths(spark, "transactions")
    day_folders.append_load(load_history(spark, data_dir), table_path, "history")
    day_folders.append_runs(load_batches(spark, data_dir), table_path)
    file_counts = day_folders.compact(spark, table_path)
    totals = compute_control_totals(
        day_folders.read_day_partitions(spark, table_path), "day_folder"
    )
    return totals.drop("valid_count").join(file_counts, "day_folder")


def ingest_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return each accepted or quarantined message's status and typed values."""
    messages = load_table(spark, data_dir, "transaction_feed")
    validated_messages = ingest_feed(
        messages, *make_scratch_paths(spark, "transactions", "quarantine")
    )
    return validated_messages.select("message_id", "status", *TRANSACTION_COLUMNS)


def feed_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw messages to stored daily metrics: ingest the feed, then run the main job on it."""
    transactions_path, quarantine_path, output_root = make_scratch_paths(
        spark, "transactions", "quarantine", "outputs"
    )
    ingest_feed(
        load_table(spark, data_dir, "transaction_feed"),
        transactions_path,
        quarantine_path,
    )
    run_etl(spark, transactions_path, output_root)
    return read_table(spark, get_output_paths(output_root)[METRICS_DATASET])
