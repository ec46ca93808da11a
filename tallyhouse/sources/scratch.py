"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources import files
from tallyhouse.sources.parquet import store_table


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = files.ManagedFolder(spark, tempfile.gettempdir(), "tallyhouse")
        temp_dir.discard_at_exit()
        checkpoint_dir = temp_dir.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    scratch_dir = files.ManagedFolder(spark, get_shared_folder(spark), label)
    scratch_dir.discard_at_exit()
    return scratch_dir.path


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage, deleted when the ``with`` block exits."""
    temp_dir = files.ManagedFolder(spark, get_shared_folder(spark), label)
    try:
        yield temp_dir.path
    finally:
        temp_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all downstream uses see the same rows."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new attribute IDs, avoiding ambiguous columns when joining back to the source.
    return df.toDF(*df.columns).checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    This has more overhead than ``materialize``. Use it for large results, where readers benefit
    from column pruning, and in loops, where a checkpoint inherits an ever-growing size estimate.
    """
    return store_table(
        df, files.join(create_scratch_folder(df.sparkSession, "stage"), "rows")
    )
