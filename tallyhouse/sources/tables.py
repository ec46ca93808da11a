"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_table

TABLE_SCHEMAS = {
    "raw_transactions": schemas.TRANSACTIONS,
    "transaction_batches": schemas.CHANGE_BATCHES,
    "transaction_feed": schemas.FEED_MESSAGES,
    "report_requests": schemas.REPORT_REQUESTS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, validating it against its registered schema, if any."""
    return read_table(spark, get_table_path(data_dir, name), TABLE_SCHEMAS.get(name))
