"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots. The index is partitioned into
bounded-size shards of vectors with similar norms, so ranking within a shard depends on direction.
Each task takes one shard and one block of queries, builds an inverted index over the pivots, ranks
candidates by footrule distance and reranks them by exact score. Identical vectors are deduplicated
into one index entry, so duplicates cannot displace other candidates.

Both inputs have ``vec_id`` and an ``embedding`` array. A row is skipped if its id or vector is
null, or its vector is empty, all zero, or has a null or non-finite component. Shorter vectors are
zero-padded, duplicate rows count once, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.permutations import (
    PIVOT_TYPE,
    InvertedIndex,
    as_matrix,
    normalise_rows,
    find_nearest_pivots,
    rerank,
)
from tallyhouse.llm.words import positions_within_runs, run_offsets
from tallyhouse.operators.ordering import get_top_n_per_group
from tallyhouse.sources.scratch import stage

_MAX_SHARD_NORM_RATIO = 1.2
_MAX_PREFIX_LENGTH = 255
_MAX_TASKS = 100_000


class PermutationIndex(NamedTuple):
    """An index of distinct vectors and their ids, built on unit-norm ``pivots``.

    ``entries`` has each vector's ``fingerprint``, ``shard``, ``embedding`` and ``prefix``.
    ``members`` maps each ``vec_id`` to the ``fingerprint`` of its vector.
    """

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    shards: int
    members: DataFrame


def build_index(
    vectors: DataFrame,
    pivot_count: int = 4096,
    prefix_length: int = 128,
    shard_size: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index all valid rows, sampling at most ``pivot_count`` of them as pivots."""
    if not 1 <= prefix_length <= _MAX_PREFIX_LENGTH or not 1 <= pivot_count <= 2**16:
        raise ValueError(
            f"use up to {2**16} pivots and prefixes of up to {_MAX_PREFIX_LENGTH}"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, dim = valid_vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    random_key = shiftrightunsigned(xxhash64(lit(seed), "vec_id"), 11) / float(2**53)
    sample = valid_vectors.filter(random_key * num_rows < 2 * pivot_count + 50).orderBy(
        random_key, "embedding"
    )
    sampled_embeddings = sample.limit(pivot_count).toArrow()["embedding"]
    pivots = np.unique(
        normalise_rows(as_matrix(sampled_embeddings, dim or 1))[0], axis=0
    )
    prefix_length = min(prefix_length, len(pivots))

    zeros = array_repeat(lit(0.0), pivots.shape[1] - F.size("embedding"))
    padded = valid_vectors.withColumn("embedding", concat("embedding", zeros))
    members = stage(padded.select(_fingerprint(), "vec_id").distinct())
    unique_vectors = padded.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    entries = stage(
        _with_prefixes(
            unique_vectors.select(valid_vectors.columns), pivots, prefix_length
        )
    )
    # Safe to collect: the range of a double allows fewer than 10,000 norm bands.
    band_sizes = sorted(entries.groupBy("band").count().collect())
    bands = lit([band for band, _ in band_sizes]).cast("array<bigint>")
    shards_per_band = [math.ceil(size / shard_size) for _, size in band_sizes]
    shard_end, shard_count = (
        map_from_arrays(bands, lit(values).cast("array<bigint>"))[col("band")]
        for values in (list(accumulate(shards_per_band)), shards_per_band)
    )
    shard = (shard_end - 1 - pmod(xxhash64("vec_id"), shard_count)).alias("shard")
    sharded = entries.select(_fingerprint(), shard, "embedding", "prefix")
    return PermutationIndex(
        pivots, prefix_length, sharded, sum(shards_per_band), members
    )


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    tolerance: float = 0.0,
    block_size: int = 2048,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``,
    with ties broken by smaller id. If there are fewer than ``k`` candidates, all are returned; if
    either input is empty, so is the result. An id with multiple vectors uses its best score.
    A higher ``tolerance`` stops reranking earlier, and a negative one makes the search exact.
    """
    pivots = index.pivots
    prefix_length = index.prefix_length
    num_blocks = max(1, math.ceil(queries.count() / block_size))

    def decode_prefixes(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["prefix"].to_pylist()), PIVOT_TYPE).reshape(
            -1, prefix_length
        )

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        shard = shard.sort_by("vec_id")
        matrix = as_matrix(shard["embedding"], pivots.shape[1])
        id_lists = shard["ids"]
        ids = pc.list_flatten(id_lists).to_numpy()
        id_counts = pc.list_value_length(id_lists).to_numpy()
        starts = run_offsets(id_counts)
        first_ids = ids[starts]
        second_ids = ids[starts + (id_counts > 1)]
        inverted_index = InvertedIndex(decode_prefixes(shard), len(pivots))
        query_matrix = as_matrix(block["embedding"], pivots.shape[1])
        for query_id, query, prefix in zip(
            block["vec_id"].to_numpy(), query_matrix, decode_prefixes(block)
        ):
            ranking = np.argsort(inverted_index.footrule(prefix), kind="stable")
            min_ids = np.where(first_ids == query_id, second_ids, first_ids)
            ranking = ranking[(min_ids != query_id)[ranking]]
            rows, scores = rerank(query, matrix, min_ids, ranking, k, tolerance)
            neighbour_ids = ids[
                np.repeat(starts[rows], id_counts[rows])
                + positions_within_runs(id_counts[rows])
            ]
            scores = np.repeat(scores, id_counts[rows])
            order = np.lexsort((neighbour_ids, -scores))
            top_k = order[neighbour_ids[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), neighbour_ids[top_k], scores[top_k])
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def group_by_cell(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        num_tasks = max(1, min(index.shards * num_blocks, _MAX_TASKS))
        cell = (col("shard").cast("long") * num_blocks + col("block")).alias("cell")
        cells = (
            df.withColumn(replica_col, replica_ids)
            .select("*", cell)
            .drop("shard", "block", "band")
        )
        return cells.repartition(2 * num_tasks, "cell").groupBy("cell")

    # Only k + 1 ids per vector are needed: ties go to the smaller id, and one may be the query's own.
    ids_by_fingerprint = (
        get_top_n_per_group(index.members, ["fingerprint"], ["vec_id"], k + 1, "rank")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            sort_array(collect_list("vec_id")).alias("ids"),
        )
    )
    encoded_queries = _with_prefixes(
        _filter_valid_vectors(queries).filter(lit(prefix_length > 0)).distinct(),
        pivots,
        prefix_length,
    )
    query_blocks = encoded_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    candidates = (
        group_by_cell(
            index.entries.join(ids_by_fingerprint, "fingerprint").drop("fingerprint"),
            "block",
            num_blocks,
        )
        .cogroup(group_by_cell(query_blocks, "shard", index.shards))
        .applyInArrow(search_cell, "query_id bigint, vec_id bigint, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    nearest = get_top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int, **search_options: float
) -> float:
    """Compute recall@k against an exhaustive search. Return 1 if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    exact = find_nearest_neighbours(index, queries, k, tolerance=-1).select(join_keys)
    joined = exact.join(
        find_nearest_neighbours(index, queries, k, **search_options), join_keys, "left"
    )
    num_found, num_expected = joined.agg(count("rank"), count("*")).first()
    return num_found / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _fingerprint() -> Column:
    """Hash the embedding to 128 bits so that ids can be shuffled without the full vector."""
    hashes = (xxhash64(lit(name), "embedding").alias(name) for name in ("high", "low"))
    return struct(*hashes).alias("fingerprint")


def _with_prefixes(
    valid_vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def add_prefix_and_band(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, log_norms = normalise_rows(
                as_matrix(batch["embedding"], pivots.shape[1])
            )
            prefixes = pa.array(
                map(bytes, find_nearest_pivots(unit_vectors, pivots, prefix_length)),
                pa.binary(),
            )
            bands = np.round(log_norms / math.log(_MAX_SHARD_NORM_RATIO)).astype(
                np.int64
            )
            yield batch.append_column("prefix", prefixes).append_column(
                "band", pa.array(bands)
            )

    schema = "vec_id bigint, embedding array<double>, prefix binary, band bigint"
    return valid_vectors.mapInArrow(add_prefix_and_band, schema)
