"""Market basket analysis: frequent product pairs and the product groups they form.

A basket is the set of distinct products that one customer bought at one timestamp. For checkouts of
up to ``MAX_ORDINARY_LINES`` lines, pairs are generated in place at a bounded cost per line.

In larger checkouts, only pairs that share at least two baskets matter, and these can be found
either by basket or by product. A product is *rare* in a large basket if the number of large baskets
containing it is at most the square root of that basket's size. Two rare products are not paired
directly. Instead, each keeps a short list of the baskets in which it is rare, and pairs are only
generated from intersections of two baskets that share several rare products. A product that is not
rare is paired with every other product in the basket.

Large baskets therefore incur quadratic cost only for products that recur in them. When grouping,
even products that recur in the same few baskets are only linked to one representative.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    unix_micros,
    xxhash64,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

MAX_ORDINARY_LINES = 32

_BASKET_KEYS = ["customer_id", "timestamp"]
_PAIR_KEYS = ["product_a", "product_b"]
_PRODUCTS_PER_TILE = 256


class _Baskets(NamedTuple):
    ordinary: DataFrame
    large_items: DataFrame
    products: DataFrame
    count: DataFrame


def find_frequent_pairs(
    sales: DataFrame, min_support: int = 2, max_ordinary_lines: int = MAX_ORDINARY_LINES
) -> DataFrame:
    """Return product pairs that share at least ``min_support`` baskets, with their ``lift``."""
    baskets = _find_baskets(sales, min_support, max_ordinary_lines)
    rare_pairs = _find_pairs_in_intersections(
        filter_not_null(baskets.products, "rare_in")
    )
    expected_count = (
        col("baskets_a").cast("double") * col("baskets_b") / baskets.count.scalar()
    )
    return _count_shared_baskets(baskets, rare_pairs, min_support).withColumn(
        "lift", col("shared_baskets") / expected_count
    )


def find_product_groups(
    sales: DataFrame,
    min_support: int = 2,
    inverse_min_jaccard: int = 20,
    max_ordinary_lines: int = MAX_ORDINARY_LINES,
) -> DataFrame:
    """Return each product's group ID (the smallest product ID in the group) and group size.

    Two products are linked if they share at least ``min_support`` baskets and the Jaccard
    similarity of their basket sets is at least ``1 / inverse_min_jaccard``. Groups are the
    connected components of the resulting graph.
    """
    baskets = _find_baskets(sales, min_support, max_ordinary_lines)
    # Represent products that are rare in the same baskets by the one with the lowest basket count.
    # Any product that those baskets link to one of the others is also linked to the representative.
    rare_products = filter_not_null(baskets.products, "rare_in")
    representatives = rare_products.groupBy("rare_in").agg(
        min_by("product_id", struct("baskets", "product_id")).alias("product_id")
    )
    support = col("shared_baskets")
    rare_pairs = _find_pairs_in_intersections(
        rare_products, representatives.select("product_id")
    )
    edges = _count_shared_baskets(baskets, rare_pairs, min_support).filter(
        support * inverse_min_jaccard >= col("baskets_a") + col("baskets_b") - support
    )
    components = connected_components(edges, *_PAIR_KEYS).toDF("product_id", "group_id")
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = baskets.products.join(components, "product_id", "left").select(
        "product_id", coalesce("group_id", "product_id").alias("group_id")
    )
    return join_lookup(grouped, sizes, ["group_id"], "left").select(
        "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def _find_baskets(
    sales: DataFrame, min_support: int, max_ordinary_lines: int
) -> _Baskets:
    """Build ordinary baskets as arrays, large baskets as rows, and per-product basket stats."""
    if min_support < 2:
        raise ValueError("min_shared must be at least 2")
    columns = [*_BASKET_KEYS, "product_id"]
    line_items = filter_not_null(sales, *columns).select(*columns)
    large_checkouts = materialize(
        line_items.groupBy(*_BASKET_KEYS)
        .agg(ceil(F.count("*") / max_ordinary_lines).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    # Hash large checkouts into buckets of ordinary size; ``piece`` is null for all other checkouts.
    bucketed = materialize(
        join_lookup(line_items, large_checkouts, _BASKET_KEYS, "left")
        .groupBy(*_BASKET_KEYS, pmod(xxhash64("product_id"), "pieces").alias("piece"))
        .agg(collect_set("product_id").alias("products"))
    )
    ordinary = bucketed.filter("piece IS NULL")
    large = bucketed.filter("piece IS NOT NULL")

    item = explode("products").alias("product_id")
    sizes = materialize(
        large.groupBy(*_BASKET_KEYS).agg(F.sum(size("products")).alias("size"))
    )
    counts = materialize(
        bucketed.select(item, "piece")
        .groupBy("product_id")
        .agg(F.count("*").alias("baskets"), F.count("piece").alias("large_baskets"))
    )
    basket_id = concat_ws("@", "customer_id", unix_micros("timestamp")).alias("basket")
    items = join_lookup(large, sizes, _BASKET_KEYS).select(basket_id, "size", item)
    large_items = materialize(
        join_lookup(
            items, counts.filter(col("baskets") >= min_support), ["product_id"]
        ).select(*items.columns, (col("large_baskets") <= sqrt("size")).alias("rare"))
    )
    rare_in = concat_ws(",", sort_array(collect_list("basket"))).alias("rare_in")
    basket_lists = large_items.filter("rare").groupBy("product_id").agg(rare_in)
    products = materialize(
        counts.drop("large_baskets").join(basket_lists, "product_id", "left")
    )
    count = (
        ordinary.select(*_BASKET_KEYS)
        .union(sizes.select(*_BASKET_KEYS))
        .agg(F.count("*"))
    )
    return _Baskets(ordinary, large_items, products, count)


def _count_shared_baskets(
    baskets: _Baskets, rare_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Count the baskets where two products were paired directly, plus those where both are rare."""
    ordinary_items = baskets.ordinary.select(
        "products", explode("products").alias("product_a")
    )
    ordinary_pairs = ordinary_items.select(
        "product_a", explode("products").alias("product_b")
    )
    large_items = baskets.large_items.withColumn("visits", ~col("rare"))
    pairs = (
        ordinary_pairs.filter("product_a < product_b")
        .union(_pairs_within(large_items, ["basket"]))
        .withColumn("meetings", lit(1))
        .union(rare_pairs.withColumn("meetings", lit(0)))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("meetings").alias("meetings"))
    )
    for side in "ab":
        key, *value_cols = (
            f"{name}_{side}" for name in ("product", "baskets", "rare_in")
        )
        keys = ordinary_items.select(col("product_a").alias(key))
        pairs = join_lookup(
            pairs, baskets.products.toDF(key, *value_cols), [key], skewed_like=keys
        )
    both_rare = array_intersect(split("rare_in_a", ","), split("rare_in_b", ","))
    support = col("meetings") + coalesce(array_size(both_rare), lit(0))
    return pairs.select(
        *_PAIR_KEYS, support.alias("shared_baskets"), "baskets_a", "baskets_b"
    ).filter(col("shared_baskets") >= min_support)


def _find_pairs_in_intersections(
    rare_df: DataFrame, representatives: DataFrame | None = None
) -> DataFrame:
    """Return pairs of products that are both rare in the same two baskets."""
    rare_df = rare_df.select("product_id", split("rare_in", ",").alias("rare_in"))
    if representatives is None:
        rare_df = rare_df.withColumn("visits", lit(True))
    else:
        flagged = representatives.withColumn("visits", lit(True))
        rare_df = rare_df.join(flagged, "product_id", "left").fillna({"visits": False})
    basket_cols = ["one", "other"]
    items = (
        rare_df.withColumn("one", explode("rare_in"))
        .select("product_id", "visits", "one", explode("rare_in").alias("other"))
        .filter("one < other")
    )
    sizes = (
        items.groupBy(*basket_cols).agg(F.count("*").alias("size")).filter("size > 1")
    )
    return _pairs_within(
        join_lookup(items, materialize(sizes), basket_cols), basket_cols
    )


def _pairs_within(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's unique product pairs in which at least one product has ``visits`` set.

    The self-join is salted according to the group's ``size`` to spread large groups over many
    tasks. Each product is hashed to one tile, and those with ``visits`` set are replicated to all.
    """
    num_tiles = ceil(col("size") / _PRODUCTS_PER_TILE)
    salted = items.withColumn("tile", pmod(xxhash64("product_id"), num_tiles))
    replicated = items.filter("visits").select(
        *group_cols,
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        col("product_id").alias("guest"),
    )
    return (
        salted.join(replicated, [*group_cols, "tile"])
        .filter("NOT visits OR guest < product_id")
        .select(least("guest", "product_id"), greatest("guest", "product_id"))
    )
