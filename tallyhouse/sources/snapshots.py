"""Dated copies of a run's outputs: ``<root>/processed-data/<dataset>/run_date=<day>``.

The root is any location that Spark can write to, such as a bucket. Executors do the copying.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.parquet import (
    STORAGE_ERRORS,
    RowCounter,
    describe_error,
    read_if_exists,
    read_table,
    write_folders,
    write_table,
)

log = logging.getLogger(__name__)

# Subdirectory of the destination where downstream consumers expect published data.
PUBLISHED_FOLDER = "processed-data"


class PublishResult(NamedTuple):
    """The result of an attempt to publish a dataset."""

    dataset: str
    path: str
    published: bool
    error: str | None


def get_dataset_path(root: str, dataset: str) -> str:
    """Return the directory that holds all snapshots of a dataset."""
    return files.join(root, PUBLISHED_FOLDER, dataset)


def get_snapshot_path(root: str, dataset: str, run_date: dt.date) -> str:
    """Return a snapshot's partition path, keyed by run date rather than transaction date."""
    return files.join(
        get_dataset_path(root, dataset), f"run_date={run_date.isoformat()}"
    )


def publish_snapshot(df: DataFrame, root: str, dataset: str, run_date: dt.date) -> str:
    """Write a snapshot and return its path.

    An existing snapshot for the same run date is replaced only after the new files are complete,
    so it remains available if the write fails.
    """
    path = get_snapshot_path(root, dataset, run_date)
    counter = RowCounter(df.withColumn("run_date", lit(run_date)))
    write_folders(
        counter.rows, get_dataset_path(root, dataset), ["run_date"], keep_others=True
    )
    if not counter.count:
        # Dynamic partition overwrite is a no-op for empty input and would keep the old snapshot.
        write_table(df.limit(0), path)
    return path


def publish_output(
    spark: SparkSession, dataset: str, source_path: str, root: str, run_date: dt.date
) -> PublishResult:
    """Copy a stored output to its snapshot. Storage errors are logged and returned, not raised."""
    path = get_snapshot_path(root, dataset, run_date)
    try:
        publish_snapshot(read_table(spark, source_path), root, dataset, run_date)
    except STORAGE_ERRORS as error:
        reason = describe_error(error)
        log.warning(
            "%s stays at %s but was not published: %s", dataset, source_path, reason
        )
        return PublishResult(dataset, path, False, reason)
    log.info("published %s to %s", dataset, path)
    return PublishResult(dataset, path, True, None)


def publish_outputs(
    spark: SparkSession, outputs: Mapping[str, str], root: str, run_date: dt.date
) -> list[PublishResult]:
    """Try to publish all ``outputs`` concurrently, given as a mapping of dataset to source path."""
    jobs = [
        partial(publish_output, spark, *output, root, run_date)
        for output in outputs.items()
    ]
    return run_concurrently(spark, jobs)


def read_snapshots(
    spark: SparkSession, root: str, dataset: str, schema: StructType
) -> DataFrame:
    """Read all snapshots of a dataset. Filter on ``run_date`` for partition pruning."""
    snapshot_schema = StructType([StructField("run_date", DateType()), *schema.fields])
    return read_if_exists(spark, get_dataset_path(root, dataset), snapshot_schema)
