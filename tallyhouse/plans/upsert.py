"""A merge-on-read transaction table that exposes the latest version of every changed sale.

Rewriting the history for each day's changes would be too expensive. Instead, an upsert writes only
the latest versions to a delta (``pending``) layer, which supersedes matching rows in the base
(``settled``) layer at read time. Periodic compaction merges the deltas into the base. Both layers
are bucketed by id range, and only the buckets affected by a change are read or written. Within a
file, base rows are sorted by id.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit

from tallyhouse.operators.changes import get_latest_versions, get_unchanged_rows
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.schemas import TRANSACTIONS, VERSIONED_TRANSACTIONS, conform_to_schema
from tallyhouse.sources.batches import filter_by_run_date, get_run_dates
from tallyhouse.sources.parquet import cluster_for_write, rebalanced, write_folders
from tallyhouse.sources.versioned import VersionedTable

ROWS_PER_BUCKET = 100_000_000
MIN_BUCKETS = 8

_SETTLED, _PENDING = "settled", "pending"
_NULL_ID_BUCKET = -1


class TransactionStore:
    """The transaction table at ``path``. Each write is atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, VERSIONED_TRANSACTIONS)

    @property
    def is_loaded(self) -> bool:
        """Whether ``load`` has completed."""
        return self._table.version > 0

    def load(self, history: DataFrame, expected_rows: int | None = None) -> None:
        """Overwrite the table with ``history``, including duplicates and null ids.

        This fixes the bucket layout, so pass ``expected_rows`` if the table will grow much larger.
        """
        row_count = expected_rows or history.count()
        num_buckets = max(MIN_BUCKETS, math.ceil(row_count / ROWS_PER_BUCKET))
        # Allocate twice the buckets that the history needs, so that new ids start in empty ones.
        layout = {
            "ids_per_bucket": max(1, math.ceil(row_count / num_buckets)),
            "buckets": 2 * num_buckets,
        }
        base_df = conform_to_schema(history, TRANSACTIONS).withColumn(
            "change_id", lit(None).cast("long")
        )
        part_col = _part_column(_SETTLED, _bucket_column(**layout))
        self._table.replace_parts(
            self._table.parts, base_df, part_col, _cluster_and_sort_by_id, layout=layout
        )

    def bucket_of_row(self) -> Column:
        """Return an expression that maps a row's ``transaction_id`` to its bucket."""
        if not self.is_loaded:
            raise RuntimeError("the transaction store has not been loaded")
        return _bucket_column(**self._table.properties["layout"])

    def merge(self, changes: DataFrame) -> list[int]:
        """Upsert the changes that have a transaction id and return the affected buckets.

        The highest ``change_id`` wins, regardless of out-of-order or duplicate delivery.
        """
        keyed_changes = conform_to_schema(
            filter_not_null(changes, "transaction_id"), VERSIONED_TRANSACTIONS
        )
        bucket_col = self.bucket_of_row()
        buckets = sorted(
            row[0] for row in keyed_changes.select(bucket_col).distinct().collect()
        )
        if buckets:
            parts = _part_names(_PENDING, buckets)
            latest_df = get_latest_versions(
                self._table.read(parts).unionByName(keyed_changes)
            )
            self._table.replace_parts(
                parts, latest_df, _part_column(_PENDING, bucket_col)
            )
        return buckets

    def read(
        self, buckets: Iterable[int] | None = None, id_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows, with the ``change_id`` that wrote them (null for original rows).

        ``buckets`` and ``id_filter``, a predicate on ``transaction_id``, limit what is read.
        """
        delta_buckets = self._buckets_in(_PENDING)
        selected_buckets = (
            delta_buckets | self._buckets_in(_SETTLED)
            if buckets is None
            else set(buckets)
        )
        unchanged_df = self._layer(
            _SETTLED, selected_buckets - delta_buckets, id_filter
        )
        changed_buckets = selected_buckets & delta_buckets
        return (
            unchanged_df.unionByName(self._resolved(changed_buckets, id_filter))
            if changed_buckets
            else unchanged_df
        )

    def compact(self) -> None:
        """Merge the delta layer into the base layer, so that reads need no join."""
        if buckets := self._buckets_in(_PENDING):
            parts = _part_names(_SETTLED, buckets) + _part_names(_PENDING, buckets)
            part_col = _part_column(_SETTLED, self.bucket_of_row())
            self._table.replace_parts(
                parts, self._resolved(buckets), part_col, _cluster_and_sort_by_id
            )

    def _layer(
        self, layer: str, buckets: set[int], id_filter: Column | None
    ) -> DataFrame:
        df = self._table.read(_part_names(layer, buckets))
        return df if id_filter is None else df.filter(id_filter)

    def _resolved(
        self, buckets: set[int], id_filter: Column | None = None
    ) -> DataFrame:
        base_df = self._layer(_SETTLED, buckets, id_filter)
        delta_df = self._layer(_PENDING, buckets, id_filter)
        # An already compacted change can be newer than a delta row. Its id is unique in the base.
        conflicting_df = filter_not_null(base_df, "change_id").join(
            delta_df, "transaction_id", "left_semi"
        )
        latest_df = get_latest_versions(delta_df.unionByName(conflicting_df))
        # Cluster by bucket to match the base rows, so that compaction need not shuffle the base.
        clustered_df = rebalanced(
            latest_df.withColumn("bucket", self.bucket_of_row()), ["bucket"]
        )
        return get_unchanged_rows(base_df, delta_df).unionByName(
            clustered_df.drop("bucket")
        )

    def _buckets_in(self, layer: str) -> set[int]:
        layer_bucket_pairs = (part.split("_") for part in self._table.parts)
        return {
            int(bucket)
            for part_layer, bucket in layer_bucket_pairs
            if part_layer == layer
        }


def merge_runs(
    store: TransactionStore, batches: DataFrame, quarantine_path: str
) -> list[dt.date]:
    """Merge each ``run_date`` in ascending order, and return those dates.

    Rows with a null transaction id match no sale. They are written to ``quarantine_path``,
    partitioned by ``run_date``.
    """
    null_id_df = batches.filter("transaction_id IS NULL").distinct()
    write_folders(
        rebalanced(null_id_df, ["run_date"]),
        quarantine_path,
        ["run_date"],
        keep_others=True,
    )
    run_dates = get_run_dates(batches)
    for run_date in run_dates:
        store.merge(filter_by_run_date(batches, run_date))
    return run_dates


def _cluster_and_sort_by_id(rows: DataFrame, by: list[str]) -> DataFrame:
    return cluster_for_write(rows, by).sortWithinPartitions(*by, "transaction_id")


def _bucket_column(ids_per_bucket: int, buckets: int) -> Column:
    """Assign id ranges to buckets round-robin, so sparse ids cannot inflate the bucket count."""
    bucket_col = expr(f"pmod(transaction_id div {ids_per_bucket}, {buckets})")
    return coalesce(bucket_col, lit(_NULL_ID_BUCKET))


def _part_column(layer: str, bucket_col: Column) -> Column:
    return concat(lit(f"{layer}_"), bucket_col.cast("string"))


def _part_names(layer: str, buckets: Iterable[int]) -> list[str]:
    return [f"{layer}_{bucket}" for bucket in buckets]
