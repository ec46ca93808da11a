"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

A sketch has a fixed size, so these operators shuffle a few kilobytes per task and group instead
of every distinct id or amount.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.days import period_structs
from tallyhouse.functions.measures import daily_measures
from tallyhouse.operators.enrich import filter_not_null, filter_valid_dates

# 2**15 HyperLogLog registers: 32 KiB per sketch and a standard error of 0.6%.
DISTINCT_PRECISION = 15
# The percentile rank error is at most 0.1% of the row count.
PERCENTILE_ACCURACY = 1_000
# The frequent-item count error is at most 3.5 / 16,384 of the row count.
MAX_TRACKED_VALUES = 10_000
# Keys below this share are left to adaptive query execution. Also bounds the number of hot keys.
MIN_HOT_KEY_SHARE = 0.001

_MERGE_GROUPS = 256


def estimate_daily_metrics(sales: DataFrame) -> DataFrame:
    """The daily metrics with estimated distinct counts. All other measures are exact."""
    return sales.groupBy("date").agg(
        *daily_measures(),
        hll_sketch_estimate(_distinct_sketch("product_id")).alias("unique_products"),
        hll_sketch_estimate(_distinct_sketch("customer_id")).alias("unique_customers"),
    )


def build_daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build one bounded-size ``customer_sketch`` per ``sale_day`` to store and merge later."""
    daily_sketches = (
        filter_not_null(sales, "customer_id")
        .groupBy("date")
        .agg(_distinct_sketch("customer_id").alias("customer_sketch"))
    )
    return filter_valid_dates(daily_sketches).select("sale_day", "customer_sketch")


def estimate_period_customers(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "all")
) -> DataFrame:
    """Estimate distinct customers per period using only the daily sketches."""
    return (
        sketches.select(
            inline(array(*period_structs("sale_day", grains))), "customer_sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("customer_sketch")).alias(
                "unique_customers"
            ),
        )
    )


def estimate_revenue_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each date's sale count and approximate percentiles, each an observed sale amount."""
    estimates = percentile_approx(
        "revenue", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return sales.groupBy("date").agg(
        count("*").alias("valid_count"),
        *(
            estimates[index].alias(f"revenue_p{p}")
            for index, p in enumerate(percentiles)
        ),
    )


def frequent_keys(
    df: DataFrame, keys: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find the values of each 64-bit key that occur in at least ``min_share`` of its non-null rows.

    Returns ``key_kind``, ``key_id``, ``estimated_count`` and ``key_rows`` for all keys in one pass.
    There are no false negatives, but values below ``min_share`` by less than the sketch's error
    may be included.
    """
    threshold = min_share - 3.5 / MAX_TRACKED_VALUES
    if threshold < 2 / MAX_TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    # The sketch ranks null like any other value, so reserve an extra slot for it.
    top_k = math.ceil(1 / threshold) + 1

    keyed = df.select(*(key.cast("long").alias(name) for name, key in keys.items()))
    partial_aggs = []
    merge_aggs = []
    result_structs = []
    for name in keys:
        partial_aggs += [
            expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_VALUES})").alias(name),
            count(name).alias(f"{name}_rows"),
        ]
        combine_sql = f"approx_top_k_combine({name}, {MAX_TRACKED_VALUES})"
        merge_aggs += [
            expr(combine_sql).alias(name),
            F.sum(f"{name}_rows").alias(f"{name}_rows"),
        ]
        result_structs.append(
            struct(
                lit(name).alias("key_kind"),
                col(f"{name}_rows").alias("key_rows"),
                expr(f"approx_top_k_estimate({name}, {top_k})").alias("top"),
            )
        )
    # Merge in two stages so the final task does not receive one sketch per scan task.
    return (
        keyed.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(*partial_aggs)
        .groupBy(lit(True))
        .agg(*merge_aggs)
        .select(inline(array(*result_structs)))
        .select(
            "key_kind", inline("top").alias("key_id", "estimated_count"), "key_rows"
        )
        .filter(col("key_id").isNotNull())
        .filter(col("estimated_count") >= threshold * col("key_rows"))
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the products and customers that each account for at least ``min_share`` of the sales."""
    keys = {"product": col("product_id"), "customer": col("customer_id")}
    return frequent_keys(sales, keys, min_share).drop("key_rows")


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, DISTINCT_PRECISION)
