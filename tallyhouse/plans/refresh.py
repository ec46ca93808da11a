"""Incremental refresh of date-partitioned daily metrics, rewriting only the affected partitions.

Averages and distinct counts are not additive, so an affected date is recomputed from all its sales.
Each distinct date string has its own partition, as do sales with a null date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.days import UNDATED, unique_date_partition_value
from tallyhouse.operators.changes import get_changed_days, filter_by_dates
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.rollups import daily_metrics
from tallyhouse.plans.audit import DatasetAudit, audit_dataset
from tallyhouse.plans.etl import METRICS_DATASET
from tallyhouse.schemas import DAILY_METRICS
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_empty_df, create_literal_df
from tallyhouse.sources.parquet import write_folders, write_table
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The recomputed ``date`` values and the post-refresh audit of the metrics store."""

    dates: DataFrame
    audit: DatasetAudit


def store_metrics_by_day(transactions: DataFrame, store: str) -> None:
    """Replace the whole store by the daily metrics of ``transactions``."""
    spark = transactions.sparkSession
    write_folders(_compute_partitioned_metrics(transactions), store, ["day_folder"])
    if all(map(files.is_hidden, files.list_folder(spark, store))):
        write_table(create_empty_df(spark, DAILY_METRICS), _folder(store, UNDATED))


def refresh_days(
    transactions: DataFrame, store: str, days: Collection[str | None]
) -> RefreshResult:
    """Recompute metrics for the given ``yyyy-MM-dd`` days. ``None`` selects the undated sales.

    ``transactions`` must contain all sales for those days. If it comes from
    ``read_day_partitions``, other partitions are pruned. A requested day with no valid sales is
    cleared; days that were not requested are left unchanged.
    """
    for day in set(days) - {None}:
        if dt.date.fromisoformat(day).isoformat() != day:
            raise ValueError(f"not a yyyy-MM-dd day: {day!r}")
    dates = create_literal_df(
        transactions.sparkSession, [(day,) for day in set(days)], "date string"
    )
    return _overwrite_date_partitions(
        filter_by_dates(transactions, dates), store, dates
    )


def refresh_changed_days(
    history: DataFrame,
    changes: DataFrame,
    store: str,
    applied_changes: DataFrame | None = None,
) -> RefreshResult:
    """Apply ``changes`` to a store that already reflects ``history`` and any ``applied_changes``.

    The computation does not read the store, so the refresh is idempotent and safe to retry.
    """
    dates, transactions = get_changed_days(history, changes, applied_changes)
    return _overwrite_date_partitions(transactions, store, dates)


def _overwrite_date_partitions(
    transactions: DataFrame, store: str, dates: DataFrame
) -> RefreshResult:
    spark = transactions.sparkSession
    metrics = materialize(_compute_partitioned_metrics(transactions))
    write_folders(metrics, store, ["day_folder"], keep_others=True)
    empty_partitions = (
        dates.subtract(metrics.select("date"))
        .select(unique_date_partition_value("date"))
        .toLocalIterator()
    )
    run_concurrently(
        spark,
        (
            partial(_clear_date_partition, spark, _folder(store, value))
            for (value,) in empty_partitions
        ),
    )
    audit = audit_dataset(spark, METRICS_DATASET, store)
    log.info("refreshed the store: %s", audit)
    return RefreshResult(dates, audit)


def _compute_partitioned_metrics(transactions: DataFrame) -> DataFrame:
    """Compute daily metrics with their partition column.

    Each row becomes its own file, so even a small result is repartitioned to parallelize the write.
    """
    metrics = daily_metrics(enrich(transactions)).withColumn(
        "day_folder", unique_date_partition_value("date")
    )
    return metrics.repartition(
        get_shuffle_partitions(metrics.sparkSession), "day_folder"
    )


def _clear_date_partition(spark: SparkSession, folder: str) -> None:
    """Clear a stale partition, since dynamic partition overwrite skips dates that have no rows."""
    if files.exists(spark, folder):
        write_table(create_empty_df(spark, DAILY_METRICS), folder)


def _folder(store: str, partition_value: str) -> str:
    return files.join(store, f"day_folder={partition_value}")
