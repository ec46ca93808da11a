"""Skew-aware ranks, running sums and exact percentiles.

A window sorts each group in a single task, and an unpartitioned window does so for the whole
table. These operators use a plain window only for non-skewed groups. A group with more than one
task's share of the rows is evenly range-partitioned, with a few aggregates carried between ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.sketches import MIN_HOT_KEY_SHARE, frequent_keys
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_PARTITION_ID_COL = "_slice"
_TOP_N_BUCKETS = 1_024
_NUMBERS_PER_CHUNK = 10_000


class _WindowColumns(NamedTuple):
    running: Mapping[str, Column]
    totals: Mapping[str, Column]
    previous: Mapping[str, Column]


def add_window_columns(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: str | None = None,
    *,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sum, total and lag columns over each group, in ascending order.

    Each mapping goes from an output column name to an expression: ``running`` sums it through the
    current row, ``totals`` sums it over the group, and ``previous`` lags it by one row.
    Values and group keys must be non-null. Without ``group_by``, the table is one group.
    Materialize ``df`` first if it is ordered by a floating-point sum, because a retried task could
    round the sum differently and send the row to another range partition.
    """
    window_columns = _WindowColumns(running or {}, totals or {}, previous or {})
    if group_by is None:
        return _add_range_partitioned_window_columns(df, order_by, None, window_columns)

    df, key = materialize(df), xxhash64(group_by)
    min_share = max(1 / get_shuffle_partitions(df.sparkSession), MIN_HOT_KEY_SHARE)
    hot_keys = [
        row.key_id for row in frequent_keys(df, {"key": key}, min_share).collect()
    ]
    window_exprs = _build_window_expressions([group_by], order_by, window_columns)
    non_skewed = df.filter(~key.isin(hot_keys)).withColumns(window_exprs)
    if not hot_keys:
        return non_skewed
    return non_skewed.union(
        _add_range_partitioned_window_columns(
            df.filter(key.isin(hot_keys)), order_by, group_by, window_columns
        )
    )


def _build_window_expressions(
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    window_columns: _WindowColumns,
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            name: F.sum(value).over(running_window)
            for name, value in window_columns.running.items()
        },
        **{
            name: F.sum(value).over(full_window)
            for name, value in window_columns.totals.items()
        },
        **{
            name: lag(value).over(window)
            for name, value in window_columns.previous.items()
        },
    }


def _add_range_partitioned_window_columns(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: str | None,
    window_columns: _WindowColumns,
) -> DataFrame:
    running, totals, previous = window_columns
    group_keys = [group_by] if group_by else []
    # Range bounds come from a random sample, so materialize the partitions before reusing them.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            _PARTITION_ID_COL, spark_partition_id()
        )
    )

    full_window = Window.partitionBy(*group_keys)
    ordered_window = full_window.orderBy(_PARTITION_ID_COL)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    carryover_exprs = {
        **{
            name: F.sum(F.sum(value)).over(preceding_window)
            for name, value in running.items()
        },
        **{
            name: F.sum(F.sum(value)).over(full_window)
            for name, value in totals.items()
        },
        **{
            name: lag(max_by(v, sort_key)).over(ordered_window)
            for name, v in previous.items()
        },
    }
    # At most two rows per partition, regardless of table size.
    carryover = (
        _get_boundary_group_rows(partitioned, group_by)
        .groupBy(_PARTITION_ID_COL, *group_keys)
        .agg(
            *(
                value.alias(f"_carried_{name}")
                for name, value in carryover_exprs.items()
            )
        )
    )

    window_exprs = _build_window_expressions(
        [_PARTITION_ID_COL, *group_keys], order_by, window_columns
    )
    for name in running:
        window_exprs[name] += coalesce(f"_carried_{name}", lit(0))
    for name in totals:
        window_exprs[name] = coalesce(f"_carried_{name}", window_exprs[name])
    for name in previous:
        window_exprs[name] = coalesce(window_exprs[name], f"_carried_{name}")
    return partitioned.join(
        broadcast(carryover), [_PARTITION_ID_COL, *group_keys], "left"
    ).select(*df.columns, *(value.alias(name) for name, value in window_exprs.items()))


def _get_boundary_group_rows(partitioned: DataFrame, group_by: str | None) -> DataFrame:
    """Keep each partition's first and last groups, the only ones that can span partitions."""
    if group_by is None:
        return partitioned
    bounds = partitioned.groupBy(_PARTITION_ID_COL).agg(
        F.min(group_by).alias("_first"), F.max(group_by).alias("_last")
    )
    is_boundary = col(group_by).isin(col("_first"), col("_last"))
    return partitioned.join(broadcast(bounds), _PARTITION_ID_COL).filter(is_boundary)


def compute_order_statistics(
    df: DataFrame, group_by: str, column: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute each group's ``value_count`` and exact value at each 1-based, ascending rank.

    ``ranks`` maps an output column to an expression over ``value_count``, the size of the group.
    Duplicate values are aggregated to counts before sorting. Keys and values must be non-null.
    """
    frequency = col("_copies")
    frequencies = df.groupBy(group_by, column).agg(count("*").alias("_copies"))
    ranked = add_window_columns(
        frequencies,
        [column],
        group_by,
        running={"_last_rank": frequency},
        totals={"value_count": frequency},
    )
    last_rank = col("_last_rank")
    return ranked.groupBy(group_by, "value_count").agg(
        *(
            F.max(
                when(rank.between(last_rank - frequency + 1, last_rank), col(column))
            ).alias(name)
            for name, rank in ranks.items()
        )
    )


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For a small ``n``, Spark keeps only each task's top rows before the shuffle. Above
    ``windowGroupLimitThreshold``, a preliminary top-N per salt bucket has the same effect.
    """

    def keep_top_n(candidates: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_heat", spark_partition_id() % _TOP_N_BUCKETS)
        df = keep_top_n(salted, *group_by, "_heat").drop("_heat")
    return keep_top_n(df, *group_by)


def explode_sequence(df: DataFrame, end_column: str, output_column: str) -> DataFrame:
    """Explode each row into rows numbered 1 to ``end_column``, dropping it if that is below 1.

    The sequence is generated in chunks that are repartitioned across tasks, so a row that expands
    to millions of values creates neither a huge array nor a straggler task.
    """
    end = col(end_column).cast("long")
    chunk_start = col("_chunk_start")
    chunk_starts = sequence(
        lit(1).cast("long"), end, lit(_NUMBERS_PER_CHUNK).cast("long")
    )
    numbers = sequence(chunk_start, least(end, chunk_start + (_NUMBERS_PER_CHUNK - 1)))
    return (
        df.filter(end >= 1)
        .withColumn("_chunk_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .select(*df.columns, explode(numbers).alias(output_column))
    )
