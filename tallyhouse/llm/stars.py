"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step computes a
per-node minimum, partially aggregated before the shuffle, followed by a join whose skewed keys are
handled by adaptive query execution (AQE). No task ever collects a node's full adjacency list.
"""

from __future__ import annotations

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
    when,
)

from tallyhouse.llm.lookups import aggregate_by_key
from tallyhouse.sources.scratch import stage


def star_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own. Duplicate edges, self-loops and edges with a null endpoint
    are ignored.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = stage(edge_list.select(*endpoints).filter("node != root").distinct())
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_by_key(edges, "node", least=F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_find_min_neighbours(edges, "root"), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_find_min_neighbours(edges, "node"), "node")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    is_unconverged = expr("max(is_leaf) = 1 AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("id").agg(is_unconverged).filter("unsettled").isEmpty()
