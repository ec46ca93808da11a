"""Streaming ingestion jobs that clean incoming records and append each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators import feed
from tallyhouse.operators.enrich import enrich, filter_valid_sales
from tallyhouse.schemas import CHANGE_BATCHES, ENRICHED_SALES, TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_if_exists, write_table
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runtime import deduplicate_stream, start

_ENRICHED_CHANGES_SCHEMA = StructType(
    [CHANGE_BATCHES["change_id"], *ENRICHED_SALES.fields]
)
_OUTCOME_COUNT_COLUMNS = ("accepted_count", "bad_field_count", "malformed_count")


def start_enrichment(
    changes: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates, enriches and appends valid changes with their run date."""
    sales = enrich(
        deduplicate_stream(filter_valid_sales(changes), ["change_id"]), col("run_date")
    )
    writer = (
        sales.select(*_ENRICHED_CHANGES_SCHEMA.names)
        .writeStream.format("parquet")
        .options(path=files.join(root, "enriched"), compression="snappy")
    )
    return start(changes.sparkSession, writer, root, every)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Read the enriched changes appended so far."""
    return read_if_exists(spark, files.join(root, "enriched"), _ENRICHED_CHANGES_SCHEMA)


def start_feed_validation(
    messages: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Route deduplicated messages to ``transactions`` or ``quarantine`` and count hourly outcomes.

    Writes are idempotent: a batch replayed after a restart overwrites its own subdirectory in both
    tables, and the outcome table records the last processed batch ID to avoid double counting.
    """
    spark = messages.sparkSession
    outcomes = _open_outcome_table(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch={batch_id}"
        batch_df.persist()
        try:
            accepted_df = feed.get_accepted_transactions(batch_df)
            quarantined_df = feed.get_quarantined_messages(batch_df)
            write_table(accepted_df, files.join(root, "transactions", batch_dir))
            write_table(quarantined_df, files.join(root, "quarantine", batch_dir))
            if outcomes.properties.get("batch_id") != batch_id:
                combined_counts = outcomes.read().unionByName(
                    feed.count_hourly_outcomes(batch_df)
                )
                sum_exprs = [F.sum(name).alias(name) for name in _OUTCOME_COUNT_COLUMNS]
                outcomes.replace_all(
                    combined_counts.groupBy("hour_start").agg(*sum_exprs),
                    batch_id=batch_id,
                )
        finally:
            batch_df.unpersist()

    validated_df = deduplicate_stream(feed.validate_messages(messages), ["message_id"])
    return start(
        spark, validated_df.writeStream.foreachBatch(process_batch), root, every
    )


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Read the transactions accepted from the feed so far."""
    return read_if_exists(spark, files.join(root, "transactions"), TRANSACTIONS)


def read_feed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Read the accepted, bad-field and malformed message counts per UTC hour of receipt."""
    return _open_outcome_table(spark, root).read()


def _open_outcome_table(spark: SparkSession, root: str) -> VersionedTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in _OUTCOME_COUNT_COLUMNS)
    return VersionedTable(
        spark, files.join(root, "outcomes"), f"hour_start timestamp, {counts_ddl}"
    )
