"""Post-run audits of stored datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyhouse.plans.etl import EXTRACT_DATASET, METRICS_DATASET, get_output_paths
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import (
    STORAGE_ERRORS,
    describe_error,
    read_table,
    verify_and_count,
)

COMPLETED, NO_DATA = "completed", "no_data"


class DatasetAudit(NamedTuple):
    """Audit result: missing, unreadable (with the error) or readable (with count and columns)."""

    dataset: str
    path_exists: bool
    readable: bool = False
    record_count: int | None = None
    column_names: list[str] | None = None
    error: str | None = None


class OutputReadiness(NamedTuple):
    """Which ETL outputs are readable. The status is ``completed`` if both are, else ``no_data``."""

    etl_status: str
    daily_metrics: bool
    sample_data: bool


def audit_dataset(spark: SparkSession, dataset: str, path: str) -> DatasetAudit:
    """Fully scan a dataset using the schema stored in its files. Never raises for bad data."""
    path_exists = False
    try:
        path_exists = files.exists(spark, path)
        if not path_exists:
            return DatasetAudit(dataset, path_exists)
        df = read_table(spark, path)
        return DatasetAudit(
            dataset, path_exists, True, verify_and_count(df), df.columns
        )
    except STORAGE_ERRORS as error:
        return DatasetAudit(dataset, path_exists, error=describe_error(error))


def audit_datasets(spark: SparkSession, paths: Mapping[str, str]) -> list[DatasetAudit]:
    """Audit every dataset in a mapping from name to path."""
    return run_concurrently(
        spark, [partial(audit_dataset, spark, *item) for item in paths.items()]
    )


def build_audit_table(spark: SparkSession, audits: Iterable[DatasetAudit]) -> DataFrame:
    """Return the audits as a flat DataFrame, with each dataset's column names comma-separated."""
    schema = (
        "dataset string, path_exists boolean, readable boolean, record_count bigint, "
        "column_names array<string>, error string"
    )
    audit_df = create_literal_df(spark, audits, schema)
    return audit_df.withColumn("column_names", array_join("column_names", ","))


def summarize_readiness(audits: Iterable[DatasetAudit]) -> OutputReadiness:
    """Summarize the audits of the ETL outputs. An empty but readable output counts as ready."""
    readable_datasets = {audit.dataset for audit in audits if audit.readable}
    ready_flags = (
        METRICS_DATASET in readable_datasets,
        EXTRACT_DATASET in readable_datasets,
    )
    return OutputReadiness(COMPLETED if all(ready_flags) else NO_DATA, *ready_flags)


def check_output_status(spark: SparkSession, output_root: str) -> OutputReadiness:
    """Check which outputs are currently ready. An output that is still being written is not."""
    return summarize_readiness(audit_datasets(spark, get_output_paths(output_root)))
