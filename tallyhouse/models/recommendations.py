"""Item-based recommendations of products that a customer has not bought yet.

Two products gain a link each time they are consecutive in a customer's sequence of first purchases,
in the same checkout or the next. This yields one link per purchase, whereas pairing all of a
customer's products would be quadratic. A product's neighbours are those with significantly more
links to it than expected from their popularity, with no limit on the number of neighbours and no
minimum share of its links. A product that co-occurs with everything therefore has few or no
neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import (
    explode_sequence,
    add_window_columns,
    get_top_n_per_group,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Smoothing term added to buyer counts to down-weight links from products with few buyers.
PRIOR_BUYERS = 5
# A customer's candidates are split into one scoring shard per this many purchased products.
PRODUCTS_PER_SHARD = 1_000
# Target number of candidates per task, since each task aggregates and sorts them in memory.
CANDIDATES_PER_TASK = 500_000

_ALREADY_OWNED = 0
# Approximate ratio of a vote's memory use during scoring to its use while buffered for a shuffle.
_SCORING_PER_VOTING_TASK = 4


def recommend_products(
    sales: DataFrame,
    picks: int = 10,
    lane_size: int = PRODUCTS_PER_SHARD,
) -> DataFrame:
    """Return up to ``picks`` top unpurchased products per customer, ranked by ``pick_rank``.

    Each purchased product contributes a weighted vote to all its neighbours. Remaining slots are
    filled by popularity. For a customer with k purchased products, the ``picks`` + k most popular
    are always enough, so the list is only shorter if the unpurchased products run out.
    """
    purchases = _get_first_purchases(sales)
    buyers = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    products = materialize(
        add_window_columns(
            buyers, [-col("buyers"), "product_id"], running={"place": lit(1)}
        )
    )

    customer_cols = ["customer_id", "owned_count"]
    neighbours = _find_product_neighbours(purchases, products)
    depths = purchases.filter("before IS NULL").selectExpr(
        *customer_cols, f"owned_count + {picks} AS depth"
    )
    num_tasks = _estimate_scoring_tasks(depths, neighbours)
    votes = _generate_votes(purchases, products, neighbours, num_tasks)
    popular = join_lookup(
        explode_sequence(depths, "depth", "place"), products, ["place"]
    )
    shard = pmod(xxhash64("product_id"), ceil(col("owned_count") / lane_size))
    scored = (
        purchases.select(
            *customer_cols, "product_id", lit(_ALREADY_OWNED).alias("place")
        )
        .unionByName(popular.select(*customer_cols, "product_id", "place"))
        .unionByName(
            votes.selectExpr(*customer_cols, "neighbour AS product_id", "vote"),
            allowMissingColumns=True,
        )
        .select("customer_id", shard.alias("lane"), "product_id", "vote", "place")
        .repartition(num_tasks, "customer_id", "lane")
        .groupBy("customer_id", "lane", "product_id")
        .agg(F.sum("vote").alias("score"), F.min("place").alias("place"))
        .filter(~col("place").eqNullSafe(_ALREADY_OWNED))
    )

    rank_order = [desc_nulls_last("score"), asc_nulls_last("place"), "product_id"]
    for group_cols in (["customer_id", "lane"], ["customer_id"]):
        scored = get_top_n_per_group(scored, group_cols, rank_order, picks, "pick_rank")
    return scored.select("customer_id", "pick_rank", "product_id")


def _estimate_scoring_tasks(depths: DataFrame, neighbours: DataFrame) -> int:
    """Estimate the number of scoring tasks by counting candidates without generating them.

    The purchased, popular and neighbour candidates outnumber the sales and take many times their
    shuffle size in memory, so neither the session's shuffle partition count nor adaptive query
    execution would keep tasks small enough.
    """
    counts = depths.selectExpr("owned_count + depth AS rows").union(
        neighbours.select("buyers")
    )
    num_candidates = counts.agg(F.sum("rows")).first()[0] or 0
    return max(
        get_shuffle_partitions(depths.sparkSession),
        math.ceil(num_candidates / CANDIDATES_PER_TASK),
    )


def _generate_votes(
    purchases: DataFrame, products: DataFrame, neighbours: DataFrame, scoring_tasks: int
) -> DataFrame:
    """Join each purchased product to its neighbours, salting the join key to balance tasks.

    A product's buyers are split into salt buckets based on its input and output row counts. There
    are fewer hot keys (products with several buckets) than scoring tasks, so they can always be
    broadcast.
    """
    num_salts = ceil(F.sum("buyers") / CANDIDATES_PER_TASK).alias("blocks")
    counts = products.select("product_id", "buyers").union(
        neighbours.select("product_id", "buyers")
    )
    hot_keys = broadcast(
        counts.groupBy("product_id").agg(num_salts).filter("blocks > 1")
    )
    num_tasks = max(
        get_shuffle_partitions(purchases.sparkSession),
        scoring_tasks // _SCORING_PER_VOTING_TASK,
    )
    join_keys = ["product_id", "block"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, "product_id", "left").fillna({"blocks": 1})
        return joined.select(*df.columns, salt.alias("block")).repartition(
            num_tasks, *join_keys
        )

    hash_salt = pmod(xxhash64("customer_id"), "blocks")
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    return salt_and_repartition(purchases, hash_salt).join(
        salt_and_repartition(neighbours, all_salts), join_keys
    )


def _get_first_purchases(sales: DataFrame) -> DataFrame:
    """Return each customer's distinct products, along with their total count.

    ``before`` holds the previous product in order of first purchase.
    """
    first_purchases = (
        filter_not_null(sales, "customer_id", "product_id", "timestamp")
        .groupBy("customer_id", "product_id")
        .agg(F.min("timestamp").alias("first_bought"))
    )
    # Break ties within a checkout by a per-customer hash, so any two products can be adjacent.
    ordered = add_window_columns(
        first_purchases,
        ["first_bought", xxhash64("customer_id", "product_id")],
        "customer_id",
        totals={"owned_count": lit(1)},
        previous={"before": col("product_id")},
    )
    return materialize(ordered.drop("first_bought"))


def _find_product_neighbours(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's buyer count and neighbours, with integer votes so that sums are exact.

    By the Chernoff bound, the probability of a pair reaching its link count by chance is at most
    exp(-surprisal). A pair is significant if that is below one over the number of linked products,
    which keeps the expected false positives per product below one for any catalogue size.
    """
    links = materialize(
        filter_not_null(purchases, "before")
        .selectExpr(
            "stack(2, product_id, before, before, product_id) AS (product_id, neighbour)"
        )
        .groupBy("product_id", "neighbour")
        .agg(count("*").alias("links"))
    )
    link_counts = links.groupBy("product_id").agg(F.sum("links").alias("own_links"))
    totals = materialize(
        link_counts.join(products.select("product_id", "buyers"), "product_id")
    )
    neighbour_totals = totals.selectExpr(
        "product_id AS neighbour", "own_links AS their_links"
    )
    num_links, num_products = (
        n or 1 for n in totals.agg(F.sum("own_links"), count("*")).first()
    )

    expected_links = col("own_links") * (col("their_links") / num_links)
    surprisal = col("links") * (log(col("links") / expected_links) - 1) + expected_links
    vote = floor(1e9 * col("links") / (col("buyers") + PRIOR_BUYERS))
    links_with_totals = join_lookup(links, totals, ["product_id"])
    return materialize(
        join_lookup(
            links_with_totals, neighbour_totals, ["neighbour"], skewed_like=links
        )
        .filter((col("links") > expected_links) & (surprisal > math.log(num_products)))
        .select("product_id", "buyers", "neighbour", vote.alias("vote"))
    )
