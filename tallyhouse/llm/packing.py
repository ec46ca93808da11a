"""Pack document pieces into as few training sequences as possible.

Full-length pieces become sequences without a shuffle. Shorter pieces are hash-partitioned into
bounded-size pools with similar length distributions. Each pool is bin-packed in one task using
best-fit decreasing, then refined with swaps.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.bins import best_fit_decreasing, improve_by_swaps
from tallyhouse.session import small_arrow_batches
from tallyhouse.sources.scratch import stage

PIECES_PER_POOL = 4_000


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = PIECES_PER_POOL
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Every row is assigned exactly once, including duplicates and rows of equal length. Pieces in a
    sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Pooling adds
    less than one sequence of rounding overhead per ``pool_size`` short pieces.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others pass through, including
    nulls. Empty input produces empty output. Raises ``ValueError`` for a null or out-of-range
    length, which ``tokenize_into_pieces`` never produces.
    """
    # Materialise the pieces so that their generated ids stay stable across task retries.
    with small_arrow_batches(pieces.sparkSession):
        staged = stage(
            pieces.drop("sequence_id", "offset").select(
                struct("*").alias("row"),
                col("length").cast("long"),
                monotonically_increasing_id().alias("number"),
            )
        )
    length = col("length")
    short_count, invalid_count = staged.agg(
        count_if(length < capacity),
        count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sizes = pool["length"].to_pylist()
        piece_ids = pool["number"].to_pylist()
        sequence_ids = [0] * len(sizes)
        offsets = [0] * len(sizes)
        for bin_items in improve_by_swaps(
            best_fit_decreasing(sizes, capacity), sizes, capacity
        ):
            offset = 0
            for item in bin_items:
                sequence_ids[item], offsets[item] = piece_ids[bin_items[0]], offset
                offset += sizes[item]
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    full_pieces = staged.filter(length == capacity).select(
        "row", col("number").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    num_pools = max(1, math.ceil(short_count / pool_size))
    # Force one task per pool. Pools are compute-heavy but small, so AQE would coalesce them.
    packed_pieces = (
        staged.filter(length < capacity)
        .withColumn("pool", pmod(xxhash64("number"), lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, full_pieces.schema)
    )
    return full_pieces.union(packed_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
