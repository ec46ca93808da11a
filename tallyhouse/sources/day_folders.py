"""Transactions stored as compressed, day-partitioned Parquet with exactly-once appends.

The layout is ``day_folder=<day>/load=<name>``. Each load writes its own subpartition in every day
it affects, so late-arriving rows are added without rewriting existing data, and retrying an
interrupted load overwrites only its own files. A load becomes visible to readers once its commit
marker exists in ``_loads``. Compaction merges a day's loads into one subpartition and preserves
their markers.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.days import day_folder
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.batches import get_run_dates
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.parquet import cluster_for_write, write_folders
from tallyhouse.sources.rewrites import RewriteJournal, RewriteEntry
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_MARKERS, _COMPACTIONS = "_loads", "_compactions"
_COMPACTED = "_compacted"
_PARTITION_COLUMNS = ("day_folder", "load")
_STORED_SCHEMA = StructType(
    TRANSACTIONS.fields
    + [StructField(name, StringType()) for name in _PARTITION_COLUMNS]
)
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary,"
    " day_folder string, load string"
)


def list_completed_loads(spark: SparkSession, store: str) -> list[str]:
    """Return the names of the loads that have a commit marker."""
    names = files.list_folder(spark, files.join(store, _MARKERS))
    return [name for name in names if not files.is_hidden(name)]


def append_load(transactions: DataFrame, store: str, name: str) -> bool:
    """Append transactions as the load ``name``. Return False if it was already committed."""
    if not name or "/" in name or files.is_hidden(name):
        raise ValueError(f"not usable as the name of a load: {name!r}")
    if name in list_completed_loads(transactions.sparkSession, store):
        return False
    _append_loads(transactions.withColumn("load", lit(name)), store, [name])
    return True


def append_runs(batches: DataFrame, store: str) -> list[dt.date]:
    """Append every ``run_date`` not yet loaded in a single write, and return those dates."""
    completed_loads = set(list_completed_loads(batches.sparkSession, store))
    new_runs = [
        run for run in get_run_dates(batches) if run.isoformat() not in completed_loads
    ]
    if new_runs:
        names = [run.isoformat() for run in new_runs]
        new_df = batches.filter(col("run_date").isin(new_runs))
        _append_loads(
            new_df.withColumn("load", col("run_date").cast("string")), store, names
        )
    return new_runs


def read_day_partitions(spark: SparkSession, store: str) -> DataFrame:
    """Read the committed transactions. Filter on ``day_folder`` for partition pruning."""
    loads = list_completed_loads(spark, store)
    stored_df = (
        spark.read.schema(_STORED_SCHEMA).parquet(store)
        if loads
        else create_empty_df(spark, _STORED_SCHEMA)
    )
    df = stored_df.filter(col("load").isin(*loads, _COMPACTED))
    if pending_compaction := _compactions(spark, store).unfinished():
        staged_df = spark.read.schema(_STORED_SCHEMA).parquet(pending_compaction.copy)
        df = df.filter(
            ~col("day_folder").isin(*pending_compaction.details)
        ).unionByName(staged_df)
    return df.drop("load")


def get_partition_file_stats(spark: SparkSession, store: str) -> DataFrame:
    """Return the number of committed ``files`` and their total ``bytes`` per ``day_folder``."""
    files_df = create_empty_df(spark, _FILE_LISTING_SCHEMA)
    if not all(map(files.is_hidden, files.list_folder(spark, store))):
        files_df = spark.read.load(store, "binaryFile", _FILE_LISTING_SCHEMA)
    return (
        files_df.filter(
            col("load").isin(*list_completed_loads(spark, store), _COMPACTED)
        )
        .groupBy("day_folder")
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    spark: SparkSession, store: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day partition that has more files than the target file size requires.

    Returns ``files_before``, ``bytes_before`` and ``files_after`` for every ``day_folder``. Row
    contents and other partitions' files are unchanged. During a running or interrupted compaction,
    ``read_day_partitions`` reads the affected days from a staging copy. The next compaction or
    load completes an interrupted one.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    journal = _compactions(spark, store)
    journal.resume()
    before = materialize(get_partition_file_stats(spark, store))
    max_files = ceil(col("bytes") / target_bytes)
    # Safe to collect: at most one row per calendar day.
    plan = dict(
        before.filter(col("files") > max_files)
        .select("day_folder", max_files)
        .collect()
    )
    if plan:
        df = read_day_partitions(spark, store).filter(col("day_folder").isin(*plan))
        journal.rewrite(lambda path: write_folders(df, path, ["day_folder"]), plan)
    after = get_partition_file_stats(spark, store).selectExpr(
        "day_folder", "files AS files_after"
    )
    return before.toDF("day_folder", "files_before", "bytes_before").join(
        after, "day_folder"
    )


def finish_compaction(spark: SparkSession, store: str) -> None:
    """Complete any interrupted compaction. Must be called before modifying the store."""
    _compactions(spark, store).resume()


def _compactions(spark: SparkSession, store: str) -> RewriteJournal:
    def overwrite_day(staging_path: str, day: str, file_count: int) -> None:
        partition_dir = f"day_folder={day}"
        df = spark.read.schema(TRANSACTIONS).parquet(
            files.join(staging_path, partition_dir)
        )
        repartitioned_df = (
            df.coalesce(1) if file_count == 1 else df.repartition(file_count)
        )
        compacted_df = repartitioned_df.withColumn("load", lit(_COMPACTED))
        sorted_df = compacted_df.sortWithinPartitions("load", "transaction_id")
        write_folders(sorted_df, files.join(store, partition_dir), ["load"])

    def apply_rewrite(rewrite: RewriteEntry) -> None:
        days = rewrite.details.items()
        run_concurrently(
            spark, [partial(overwrite_day, rewrite.copy, *day) for day in days]
        )

    return RewriteJournal(spark, files.join(store, _COMPACTIONS), apply_rewrite)


def _append_loads(rows: DataFrame, store: str, loads: list[str]) -> None:
    finish_compaction(rows.sparkSession, store)
    df = rows.select(
        *TRANSACTION_COLUMNS, day_folder("date").alias("day_folder"), "load"
    )
    write_folders(
        cluster_for_write(df, _PARTITION_COLUMNS),
        store,
        _PARTITION_COLUMNS,
        keep_others=True,
    )
    for load in loads:
        files.create_text(rows.sparkSession, files.join(store, _MARKERS, load), "")
    log.info("loaded %s into %s", ", ".join(loads), store)
