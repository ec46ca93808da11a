"""Transaction deduplication, change data capture (CDC) and restatement of published metrics."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnan,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from tallyhouse.functions.days import unique_date_partition_value, day_folder
from tallyhouse.functions.id_sets import bitmap_block_start, bitmap_contains
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.enrich import enrich, filter_not_null, filter_valid_sales
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rollups import daily_metrics
from tallyhouse.operators.summaries import build_id_bitmaps
from tallyhouse.schemas import TRANSACTION_COLUMNS, VERSIONED_TRANSACTIONS
from tallyhouse.sources.scratch import materialize

# Revenue differences of up to half a cent do not count as restatements.
RESTATEMENT_TOLERANCE = 0.005
# Maximum number of dates in a pushed-down IN filter. Larger sets use a semi join.
LISTED_DATES = 10_000

_MAX_FILTER_DATE_LENGTH = 64


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Keep the latest row per transaction id, breaking ties by the greatest remaining values.

    Rows with a null id cannot be versions of each other, so only exact duplicates are removed.
    Partial aggregation deduplicates within each task first, which reduces the shuffle size.
    """

    def amount_sort_keys(column: str) -> list[Column]:
        """Build sort keys so that null < NaN < numbers. By default, Spark sorts NaN highest."""
        is_number = when(col(column).isNotNull(), ~isnan(column))
        return [is_number.alias(f"{column}_is_number"), col(column)]

    sort_key = struct(
        "timestamp",
        *amount_sort_keys("revenue"),
        *amount_sort_keys("cost"),
        "product_id",
        "customer_id",
        "date",
    )
    value_columns = TRANSACTION_COLUMNS[1:]
    null_id_key = when(col("transaction_id").isNull(), struct(*value_columns))
    return (
        transactions.groupBy("transaction_id", null_id_key)
        .agg(F.max(sort_key).alias("kept"))
        .select("transaction_id", *(f"kept.{name}" for name in value_columns))
    )


def compute_duplicate_overstatement(transactions: DataFrame) -> DataFrame:
    """Compare each date's valid sales count and revenue before and after ``deduplicate``."""
    combined = filter_valid_sales(
        transactions.withColumn("kept", lit(False)).unionByName(
            deduplicate(transactions).withColumn("kept", lit(True))
        )
    )
    is_deduplicated = col("kept")
    revenue = col("revenue")
    return (
        combined.groupBy("date")
        .agg(
            count_if(~is_deduplicated).alias("reported_count"),
            count_if(is_deduplicated).alias("deduplicated_count"),
            sum_or_zero(when(~is_deduplicated, revenue)).alias("reported_revenue"),
            sum_or_zero(when(is_deduplicated, revenue)).alias("deduplicated_revenue"),
        )
        .withColumn(
            "overstated_revenue", expr("reported_revenue - deduplicated_revenue")
        )
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the row with the highest ``change_id`` per transaction id, dropping null ids."""
    value_columns = VERSIONED_TRANSACTIONS.names[1:]
    return (
        filter_not_null(changes, "transaction_id")
        .groupBy("transaction_id")
        .agg(max_by(struct(*value_columns), "change_id").alias("newest"))
        .select("transaction_id", "newest.*")
    )


def get_unchanged_rows(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``history`` rows whose transaction id is not in the materialized ``changes``.

    Changed ids are mostly recent and clustered. Encoding them as bitmaps fits many times more ids
    into a broadcast, which avoids shuffling the history.
    """
    with_block = history.withColumn("block", bitmap_block_start("transaction_id"))
    joined = join_lookup(
        with_block, build_id_bitmaps(changes, "transaction_id"), ["block"], "left"
    )
    return joined.filter(~bitmap_contains("transaction_id", "members")).select(
        *history.columns
    )


def upsert_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, replacing all rows with a matching transaction id."""
    return get_unchanged_rows(history, updates).unionByName(
        updates.select(*history.columns)
    )


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest version of each changed transaction into ``history``."""
    return upsert_versions(history, materialize(get_latest_versions(changes)))


def transactions_as_of(
    history: DataFrame, changes: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return a snapshot of the transactions as of ``run_date``, with ``change_id`` if changed.

    Later runs are ignored, so any earlier state can be reproduced. Nothing is written back.
    """
    changes_to_date = changes.filter(col("run_date") <= run_date)
    return apply_changes(
        history.withColumn("change_id", lit(None).cast("long")), changes_to_date
    )


def get_changed_days(
    history: DataFrame, changes: DataFrame, applied: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the dates affected by ``changes`` and all their transactions after the upsert.

    ``applied`` holds previously processed changes. A change that is newer than those affects the
    date of its new version and the dates of all rows it replaces. Affected dates in the history
    are found by intersecting id bitmaps, so rows from unaffected dates are never shuffled.
    """
    columns = VERSIONED_TRANSACTIONS.names
    previous = (
        changes.limit(0)
        if applied is None
        else materialize(get_latest_versions(applied))
    )
    previous = previous.select(*columns)
    latest = materialize(get_latest_versions(previous.union(changes.select(*columns))))

    version_key = ["transaction_id", "change_id"]
    incoming = latest.join(previous, version_key, "left_anti")
    superseded = previous.join(latest, version_key, "left_anti")
    first_changes = latest.join(previous, "transaction_id", "left_anti")
    changed_ids = build_id_bitmaps(first_changes, "transaction_id").toDF(
        "block", "changed"
    )
    replaced = (
        build_id_bitmaps(history, "transaction_id", by=["date"])
        .join(changed_ids, "block")
        .filter("members & changed != 0")
    )
    affected_dates = [df.select("date") for df in (incoming, superseded, replaced)]
    dates = materialize(reduce(DataFrame.union, affected_dates).distinct())
    unchanged = get_unchanged_rows(filter_by_dates(history, dates), latest)
    return dates, unchanged.unionByName(filter_by_dates(latest, dates))


def filter_by_dates(transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep rows whose date string has an exact, null-safe match in ``dates``.

    ``dates`` must be distinct and materialized. Where possible, the scan skips other dates through
    partition pruning and row group filtering.
    """
    prefixes = dates.select(
        substring("date", 1, _MAX_FILTER_DATE_LENGTH + 1), day_folder("date")
    )
    date_rows = prefixes.take(LISTED_DATES + 1)
    values = [value for value, _ in date_rows if value is not None]
    if len(date_rows) > LISTED_DATES or any(
        len(value) > _MAX_FILTER_DATE_LENGTH for value in values
    ):
        key = unique_date_partition_value("date").alias("_date")
        matched = join_lookup(
            transactions.select("*", key), dates.select(key), ["_date"], "left_semi"
        )
        return matched.select(*TRANSACTION_COLUMNS)

    predicate = col("date").isin(values)
    if len(values) < len(date_rows):
        predicate |= col("date").isNull()
    if "day_folder" in transactions.columns:
        predicate &= col("day_folder").isin([partition for _, partition in date_rows])
    return transactions.filter(predicate).select(*TRANSACTION_COLUMNS)


def recompute_daily_metrics(
    daily: DataFrame, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update ``daily``, the rollup of ``history``, recomputing dates affected by ``changes``."""
    dates, transactions = get_changed_days(history, changes)
    unchanged = daily.join(dates.toDF("touched"), expr("date <=> touched"), "left_anti")
    return unchanged.unionByName(daily_metrics(enrich(transactions)))


def find_restatements(
    old: DataFrame, new: DataFrame, tolerance: float = RESTATEMENT_TOLERANCE
) -> DataFrame:
    """Find the dates that were ``added``, ``removed`` or ``changed`` between two daily rollups."""

    def prefix_metrics(daily: DataFrame, prefix: str) -> DataFrame:
        return daily.select(
            "date",
            col("total_revenue").alias(f"{prefix}_revenue"),
            col("transaction_count").alias(f"{prefix}_count"),
        )

    metric_columns = ["old_revenue", "new_revenue", "old_count", "new_count"]
    old_revenue, new_revenue, old_count, new_count = map(col, metric_columns)
    change_kind = (
        when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .when(
            (old_count != new_count) | (F.abs(new_revenue - old_revenue) > tolerance),
            "changed",
        )
    )
    return (
        prefix_metrics(old, "old")
        .unionByName(prefix_metrics(new, "new"), allowMissingColumns=True)
        .groupBy("date")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .select("date", change_kind.alias("change_kind"), *metric_columns)
        .filter("change_kind IS NOT NULL")
    )
