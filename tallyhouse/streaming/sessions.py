"""Streaming sessionization of sales, with no limit on late-arriving data.

Without a watermark, Spark's session windows re-emit every session after every batch, and they
sort all of a customer's sales in one task. This job uses the stored table as its state instead.
Merged sessions are partitioned by the week in which they end. Most batches only append partial
sessions, and a periodic merge combines them with the stored ones, rewriting only the affected
weeks. Readers apply the same merge on read, so they always see fully merged sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.enrich import filter_valid_sales
from tallyhouse.operators.sessions import (
    SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from tallyhouse.sources import files
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runtime import start

BATCHES_PER_MERGE = 20

_WEEK = dt.timedelta(weeks=1)
_UNMERGED_PREFIX = "batch_"


def start_sessions(
    transactions: DataFrame,
    root: str,
    every: str | None = None,
    gap: dt.timedelta = SESSION_GAP,
    batches_per_merge: int = BATCHES_PER_MERGE,
) -> StreamingQuery:
    """Maintain one row per session, including open sessions. A late sale can merge two sessions."""
    table = _open_session_table(transactions.sparkSession, root)
    if table.version and _get_session_gap(table) != gap:
        raise ValueError(
            f"the stored sessions were built with a gap of {_get_session_gap(table)}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.properties.get("batch_id") == batch_id:
            return
        properties = {"batch_id": batch_id, "gap_seconds": gap.total_seconds()}
        partial_sessions = build_partial_sessions(filter_valid_sales(batch_df), gap)
        if batch_id % batches_per_merge:
            table.replace_parts(
                [], partial_sessions, lit(f"{_UNMERGED_PREFIX}{batch_id}"), **properties
            )
        else:
            parts_to_merge = _find_parts_to_merge(table, partial_sessions, gap)
            sessions = merge_sessions(
                table.read(parts_to_merge).unionByName(partial_sessions), gap
            )
            table.replace_parts(
                parts_to_merge, sessions, _week_index("last_sale"), **properties
            )

    writer = transactions.writeStream.foreachBatch(process_batch)
    return start(transactions.sparkSession, writer, root, every)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Read all sessions processed so far, merging any pending partial sessions."""
    table = _open_session_table(spark, root)
    if not _get_unmerged_parts(table):
        return table.read()
    parts_to_merge = _find_parts_to_merge(
        table, table.read([]), _get_session_gap(table)
    )
    merged_sessions = merge_sessions(
        table.read(parts_to_merge), _get_session_gap(table)
    )
    return table.read(table.parts - parts_to_merge).unionByName(merged_sessions)


def _find_parts_to_merge(
    table: VersionedTable, partial_sessions: DataFrame, gap: dt.timedelta
) -> set[str]:
    """Return the unmerged batch partitions and the weekly partitions that a merge may affect.

    A weekly partition is included if its sessions overlap any week within ``gap`` of an unmerged
    session or a row of ``partial_sessions``.
    """
    unmerged_parts = _get_unmerged_parts(table)
    if unmerged_parts == table.parts:
        return unmerged_parts
    affected_week_col = explode(
        sequence(_week_index("first_sale", -gap), _week_index("last_sale", gap))
    )
    new_sessions = table.read(unmerged_parts).unionByName(partial_sessions)
    # Both results are safe to collect: they have at most one row per calendar week.
    affected_weeks = [
        row[0] for row in new_sessions.select(affected_week_col).distinct().collect()
    ]
    candidate_parts = [
        week
        for week in table.parts - unmerged_parts
        if affected_weeks and int(week) >= min(affected_weeks)
    ]
    week_ranges = (
        table.read(candidate_parts)
        .groupBy(_week_index("last_sale"))
        .agg(F.min(_week_index("first_sale")))
        .collect()
    )
    return unmerged_parts | {
        str(last)
        for last, first in week_ranges
        if any(first <= w <= last for w in affected_weeks)
    }


def _get_unmerged_parts(table: VersionedTable) -> set[str]:
    return {part for part in table.parts if part.startswith(_UNMERGED_PREFIX)}


def _get_session_gap(table: VersionedTable) -> dt.timedelta:
    return dt.timedelta(seconds=table.properties["gap_seconds"])


def _week_index(timestamp_col: str, offset: dt.timedelta = dt.timedelta()) -> Column:
    microsecond = dt.timedelta(microseconds=1)
    return expr(
        f"(unix_micros({timestamp_col}) + {offset // microsecond}) div {_WEEK // microsecond}"
    )


def _open_session_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, files.join(root, "sessions"), SESSION_SCHEMA)
