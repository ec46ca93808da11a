"""Strict and error-tolerant Parquet reads, and table or partition overwrites."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count_if, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.schemas import MissingColumnsError, conform_to_schema
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_empty_df

log = logging.getLogger(__name__)

# Exceptions raised by reads and writes for invalid paths, corrupt files or schema mismatches.
STORAGE_ERRORS = (PySparkException, Py4JJavaError, MissingColumnsError)

_FILES_PER_TASK_THRESHOLD = 12
_LARGE_FILE_ROWS = 250_000
_MAX_ROWS_PER_TASK = 10_000_000


class ReadResult(NamedTuple):
    """The result of a read. On failure, ``table`` is empty and ``error`` holds the reason."""

    table: DataFrame
    error: str | None


class RowCounter:
    """Counts matching ``rows`` with an Observation during a write, avoiding a separate job."""

    def __init__(self, df: DataFrame, condition: Column | None = None):
        self._observed = Observation()
        count_expr = F.count("*") if condition is None else count_if(condition)
        self.rows = df.observe(self._observed, count_expr.alias("count"))

    @property
    def count(self) -> int:
        """The row count, available once ``rows`` has been written."""
        return self._observed.get["count"]


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Raises if the path or a ``schema`` column is missing."""
    df = spark.read.parquet(path)
    return df if schema is None else conform_to_schema(df, schema)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty one if not yet written. Corrupt files still raise."""
    if all(files.is_hidden(name) for name in files.list_folder(spark, path)):
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> ReadResult:
    """Read a table, returning an empty DataFrame with the same schema and the error on failure.

    Spark reads lazily, so the files are decoded eagerly here; otherwise a corrupt file would fail
    the caller's job later.
    """
    try:
        df = read_table(spark, path, schema)
        verify_and_count(df)
    except STORAGE_ERRORS as error:
        reason = describe_error(error)
        log.warning("cannot read %s: %s", path, reason)
        return ReadResult(create_empty_df(spark, schema), reason)
    return ReadResult(df, None)


def verify_and_count(df: DataFrame) -> int:
    """Count rows while decoding every column. A plain count only reads the Parquet footers."""
    columns = [f"c{index}" for index in range(len(df.columns))]
    return df.toDF(*columns).agg(F.count("*"), *map(F.count, columns)).first()[0]


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite the table at ``path``. The schema is written even if there are no rows."""
    df.write.parquet(path, mode="overwrite", compression=compression)


def store_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(df, path, compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Write tables to their paths concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, [partial(store_table, df, path) for path, df in tables.items()]
    )


def write_folders(
    df: DataFrame, path: str, by: Sequence[str], *, keep_others: bool = False
) -> None:
    """Write Snappy-compressed Parquet partitioned by the ``by`` columns.

    ``keep_others`` enables dynamic overwrite, which replaces only partitions that receive rows.
    Each task writes one file per partition it has rows for, so callers should cluster rows first.
    """
    df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    ).parquet(path, mode="overwrite", partitionBy=list(by), compression="snappy")


def rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance a computed result for ``write_folders``, letting AQE split large partitions."""
    return df.hint("rebalance", *by)


def cluster_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster a large table for ``write_folders``, avoiding a shuffle where possible.

    Transactions are roughly ordered by time and ID, so a task usually writes to few partitions.
    The ``by`` columns are scanned to check whether the current distribution would produce few or
    large files. If not, the rows are range-partitioned, which keeps small output partitions
    together and splits skewed ones.
    """
    tagged_df = df.withColumn("_task", spark_partition_id())
    rows_per_file = tagged_df.groupBy(*by, "_task").count()
    n_rows, n_files, n_tasks = rows_per_file.agg(
        F.sum("count"), F.count("*"), approx_count_distinct("_task")
    ).first()
    if (
        n_files <= _FILES_PER_TASK_THRESHOLD * n_tasks
        or n_rows / n_files >= _LARGE_FILE_ROWS
    ):
        return df
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_rows // _MAX_ROWS_PER_TASK
    )
    return tagged_df.repartitionByRange(n_partitions, *by, "_task").drop("_task")


def describe_error(error: Exception) -> str:
    """Return a one-line error summary without the stack trace."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}".splitlines()[0]
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().splitlines()[0]
