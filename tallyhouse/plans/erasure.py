"""Customer erasure: null out customer ids in all stored sales while retaining the rows."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from tallyhouse.functions.id_sets import bitmap_block_start, bitmap_contains
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.sampling import take_rows
from tallyhouse.operators.summaries import build_id_bitmaps
from tallyhouse.plans.etl import EXTRACT_DATASET, get_output_paths
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.day_folders import finish_compaction
from tallyhouse.sources.parquet import (
    RowCounter,
    read_table,
    write_folders,
    write_table,
)
from tallyhouse.sources.rewrites import RewriteJournal, RewriteEntry
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import get_dataset_path

log = logging.getLogger(__name__)

TRANSACTIONS = "transactions"
PUBLISHED_EXTRACTS = f"published_{EXTRACT_DATASET}"

_PROBE_ROWS = 10_000


def erase_customers(
    transactions_path: str,
    output_root: str,
    publish_root: str | None,
    customers: DataFrame,
) -> dict[str, int]:
    """Set the ``customer_id`` values listed in ``customers`` to null wherever they are stored.

    Covers the Parquet table at ``transactions_path`` and the current and all published extracts.
    The daily metrics contain no ids and are skipped. Returns the changed row count per dataset.

    Only datasets containing a listed id are rewritten and, if partitioned, only the affected
    partitions. An interrupted erasure may leave a dataset incomplete until it is rerun, which
    restores the rows from a staging copy with the ids already erased. Delete an interrupted run's
    copy when it is reported in the log, because later erasures do not cover it.
    """
    spark = customers.sparkSession
    finish_compaction(spark, transactions_path)
    id_bitmaps = materialize(build_id_bitmaps(customers, "customer_id"))
    output_paths = {EXTRACT_DATASET: get_output_paths(output_root)[EXTRACT_DATASET]}
    if publish_root:
        output_paths[PUBLISHED_EXTRACTS] = get_dataset_path(
            publish_root, EXTRACT_DATASET
        )
    tasks = [partial(_erase_from_table, transactions_path, id_bitmaps, required=True)]
    tasks += [
        partial(_erase_from_table, path, id_bitmaps, required=False)
        for path in output_paths.values()
    ]
    changed_counts = dict(
        zip([TRANSACTIONS, *output_paths], run_concurrently(spark, tasks), strict=True)
    )
    log.info("erased customer ids from %s rows", changed_counts)
    return changed_counts


def _erase_from_table(path: str, id_bitmaps: DataFrame, required: bool) -> int:
    spark = id_bitmaps.sparkSession

    def apply_rewrite(entry: RewriteEntry) -> None:
        staged_df = read_table(spark, entry.copy)
        partition_cols = entry.details["folders_by"]
        write_folders(staged_df, path, partition_cols, keep_others=bool(partition_cols))

    parent, separator, name = path.rstrip("/").rpartition("/")
    journal = RewriteJournal(
        spark, f"{parent}{separator}_{name}_erasures", apply_rewrite
    )
    resumed_entry = journal.resume()
    resumed_count = resumed_entry.details["changed"] if resumed_entry else 0
    if not required and all(map(files.is_hidden, files.list_folder(spark, path))):
        return resumed_count

    df = read_table(spark, path)
    partition_cols = _get_partition_columns(spark, path)
    blocks = df.withColumn("block", bitmap_block_start("customer_id"))
    flagged_df = join_lookup(blocks, id_bitmaps, ["block"], "left").withColumns(
        {
            "_listed": bitmap_contains("customer_id", "members"),
            "_folder": xxhash64(lit(0), *partition_cols),
        }
    )
    if partition_cols:
        affected_partitions = materialize(
            flagged_df.filter("_listed").select("_folder").distinct()
        )
        if affected_partitions.isEmpty():
            return resumed_count
        flagged_df = join_lookup(
            flagged_df, affected_partitions, ["_folder"], "left_semi"
        )
    elif (
        not _has_match_in_first_rows(blocks, id_bitmaps)
        and flagged_df.filter("_listed").isEmpty()
    ):
        return resumed_count

    changed_counter = RowCounter(flagged_df, col("_listed"))
    details = {"folders_by": partition_cols}
    erased_df = changed_counter.rows.withColumn(
        "customer_id", when(~col("_listed"), col("customer_id"))
    )

    def write_staging_copy(staging_path: str) -> None:
        write_table(erased_df.select(*df.columns), staging_path)
        # The journal records the details next, so a resumed erasure can report the count too.
        details["changed"] = changed_counter.count

    journal.rewrite(write_staging_copy, details)
    return resumed_count + changed_counter.count


def _has_match_in_first_rows(blocks: DataFrame, id_bitmaps: DataFrame) -> bool:
    """Return whether the first rows contain an id to erase, as a fast path to avoid a full scan.

    The full scan cannot short-circuit on its first match if the id list is too large to broadcast.
    """
    probe_df = take_rows(blocks.select("block", "customer_id"), _PROBE_ROWS)
    matches = id_bitmaps.join(broadcast(probe_df), "block").filter(
        bitmap_contains("customer_id", "members")
    )
    return not matches.isEmpty()


def _get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer a table's partition columns from its nested ``name=value`` directories."""
    for name in files.list_folder(spark, path):
        if "=" in name and not files.is_hidden(name):
            return [
                name.partition("=")[0],
                *_get_partition_columns(spark, files.join(path, name)),
            ]
    return []
