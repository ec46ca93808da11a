"""Connected components of a graph given as a table of edges.

This alternates the large-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with per-partition edge contraction, which subsumes their small-star step. A chain
of thousands of nodes converges in about a dozen iterations, and no task needs to hold an entire
component or neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import stage

LINKS_PER_CHUNK = 4_000_000


def connected_components(
    edges: DataFrame,
    src_column: str,
    dst_column: str,
    chunk_size: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component."""
    parent_edges = edges.select(
        greatest(src_column, dst_column).cast("long").alias("node"),
        least(src_column, dst_column).cast("long").alias("root"),
    ).filter("node != root")
    while True:
        # The first contraction leaves a high-degree node one edge per task; the second, just one.
        by_node = (
            _contract_edges(parent_edges, chunk_size)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        parent_edges = stage(_contract_edges(by_node, chunk_size))
        if _has_converged(parent_edges):
            return parent_edges
        parent_edges = _compress_paths(parent_edges)


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Point each node at the smallest node reachable within its chunk of a partition."""

    def contract_to_stars(pairs: np.ndarray) -> np.ndarray:
        nodes, endpoints = np.unique(pairs, return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((0, 2), np.int64)]
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= chunk_size:
                star_edges = contract_to_stars(np.concatenate(buffer))
                yield pa.record_batch(list(star_edges[:-1].T), ["node", "root"])
                # In sorted input, the largest node may have more edges in the next chunk.
                buffer = [star_edges[-1:]]
        yield pa.record_batch(
            list(contract_to_stars(np.concatenate(buffer)).T), ["node", "root"]
        )

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")


def _has_converged(edges: DataFrame) -> bool:
    """Check that every ``node`` has exactly one root and is not the root of another node."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    not_converged = expr("max(is_node) = 1 AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("id").agg(not_converged).filter("unsettled").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("grandparent")
    )
    return join_lookup(edges, parents, ["root"], "left").select(
        "node", coalesce("grandparent", "root").alias("root")
    )
