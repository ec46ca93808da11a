"""Incrementally maintain daily totals from a stream of corrections.

Partial aggregates are stored per date and narrow transaction ID range. Each micro-batch upserts
its changes and recomputes the affected ranges, which removes the contribution of superseded rows.
Subtracting old values instead would accumulate floating-point error and be applied twice on replay.
Stored rows are sorted by ID, so the scan skips the Parquet pages of unaffected ranges. Range totals
are then rolled up for each affected store bucket, and bucket totals are rolled up by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import daily_measures
from tallyhouse.operators.enrich import enrich, filter_not_null
from tallyhouse.plans.upsert import TransactionStore
from tallyhouse.sources import files
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runtime import start

BATCHES_PER_COMPACTION = 100
IDS_PER_RANGE = 1 << 12

_MAX_FILTER_RANGES = 512
_MEASURES = ("total_revenue", "total_profit", "transaction_count")
_DAILY_TOTALS_SCHEMA = (
    "date string, total_revenue double, total_profit double, transaction_count bigint"
)


def start_corrected_totals(
    history: DataFrame,
    changes: DataFrame,
    root: str,
    every: str | None = None,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Bootstrap from ``history`` on the first run only, then stream ``changes`` into the totals."""
    spark = history.sparkSession
    store = open_transaction_store(spark, root)
    daily_totals = _open_daily_totals_table(spark, root)
    by_bucket = VersionedTable(
        spark, files.join(root, "bucket_totals"), _DAILY_TOTALS_SCHEMA
    )
    # Each range total keeps its minimum ID, so transaction bucket and filter expressions apply too.
    by_range = VersionedTable(
        spark,
        files.join(root, "range_totals"),
        f"{_DAILY_TOTALS_SCHEMA}, transaction_id bigint",
    )
    sums = [F.sum(name).alias(name) for name in _MEASURES]

    def recompute_totals(buckets: Sequence[int] | None, id_filter: Column) -> None:
        bucket = store.bucket_of_row()
        updates = (
            enrich(store.read(buckets, id_filter))
            .groupBy(bucket, col("transaction_id").bitwiseAND(-IDS_PER_RANGE), "date")
            .agg(*daily_measures(), F.min("transaction_id").alias("least_id"))
            .select("date", *_MEASURES, col("least_id").alias("transaction_id"))
        )
        parts = (
            by_range.parts | by_bucket.parts
            if buckets is None
            else list(map(str, buckets))
        )
        by_range.replace_parts(
            parts, by_range.read(parts).filter(~id_filter).union(updates), bucket
        )
        totals = by_range.read(None if buckets is None else parts).withColumn(
            "bucket", bucket
        )
        by_bucket.replace_parts(
            parts, totals.groupBy("bucket", "date").agg(*sums), col("bucket")
        )
        daily_totals.replace_all(by_bucket.read().groupBy("date").agg(*sums))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if buckets := store.merge(batch_df):
            recompute_totals(buckets, _build_id_range_filter(batch_df))
        if (batch_id + 1) % batches_per_compaction == 0:
            store.compact()

    if not store.is_loaded:
        store.load(history)
    if not (daily_totals.version and by_range.version):
        recompute_totals(None, lit(True))
    return start(spark, changes.writeStream.foreachBatch(process_batch), root, every)


def open_transaction_store(spark: SparkSession, root: str) -> TransactionStore:
    """Open the store in which the stream keeps the latest version of each transaction."""
    return TransactionStore(spark, files.join(root, "transactions"))


def read_corrected_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the current revenue, profit and count for each date with valid transactions."""
    return _open_daily_totals_table(spark, root).read()


def _build_id_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate of whole ID ranges that covers the batch and is small enough to push down.

    Ranges are widened to limit their number when IDs are widely scattered.
    """
    valid_df, width = filter_not_null(batch_df, "transaction_id"), IDS_PER_RANGE
    while True:
        ranges_df = valid_df.select(col("transaction_id").bitwiseAND(-width)).distinct()
        starts = sorted(row[0] for row in ranges_df.take(_MAX_FILTER_RANGES + 1))
        if len(starts) <= _MAX_FILTER_RANGES:
            predicates = (
                f"transaction_id BETWEEN {low}L AND {low + width - 1}L"
                for low in starts
            )
            return expr(" OR ".join(predicates))
        width *= 16


def _open_daily_totals_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, files.join(root, "daily_totals"), _DAILY_TOTALS_SCHEMA)
