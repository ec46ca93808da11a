"""Ingestion jobs that keep valid records and quarantine the rest with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.enrich import get_rejected_rows, filter_valid_sales
from tallyhouse.operators.feed import (
    get_accepted_transactions,
    validate_messages,
    get_quarantined_messages,
)
from tallyhouse.sources.parquet import write_tables
from tallyhouse.sources.scratch import stage


def ingest_feed(
    messages: DataFrame, transactions_path: str, quarantine_path: str
) -> DataFrame:
    """Validate and deduplicate raw messages, then overwrite the transaction and quarantine tables.

    Returns each message's validation result. Deduplication runs after parsing, when the payloads
    of valid messages have been dropped and do not need to be shuffled.
    """
    validated_df = stage(validate_messages(messages).distinct())
    accepted_df = get_accepted_transactions(validated_df)
    quarantined_df = get_quarantined_messages(validated_df)
    write_tables({transactions_path: accepted_df, quarantine_path: quarantined_df})
    return validated_df


def quarantine_invalid_rows(
    transactions: DataFrame, valid_path: str, rejected_path: str
) -> DataFrame:
    """Overwrite both tables, routing each input row to exactly one. Return the rejected rows."""
    _, rejected_df = write_tables(
        {
            valid_path: filter_valid_sales(transactions),
            rejected_path: get_rejected_rows(transactions),
        }
    )
    return rejected_df
