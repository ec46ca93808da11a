"""Exact sales summaries that can be merged into longer periods before computing metrics.

Means and distinct counts are not additive across days, so a summary stores mergeable state: sums,
counts, and product and customer bitmaps, with one row per block of 64 ids. It is built in one
pass with partial aggregation in each scan task, and a skewed day is spread across one shuffle
key per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    try_divide,
    when,
)

from tallyhouse.functions.id_sets import bitmap_block_start, bitmap_agg
from tallyhouse.operators.enrich import filter_not_null

_PRODUCT, _CUSTOMER = 0, 1
_ADDITIVE_MEASURES = ("revenue", "profit", "margin_sum", "margin_count", "transactions")


def build_id_bitmaps(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Encode each group's non-null ids as one ``members`` bitmap per ``block``."""
    return (
        filter_not_null(df, column)
        .groupBy(*by, bitmap_block_start(column).alias("block"))
        .agg(bitmap_agg(column).alias("members"))
    )


def summarize(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize the enriched sales of each group. Product and customer ids must be integers."""

    def mask_customer_rows(column: str) -> Column:
        """Keep the value only on each sale's product row to avoid double counting."""
        return when(col("kind") == _PRODUCT, col(column))

    return (
        sales.select(
            "*", posexplode(array("product_id", "customer_id")).alias("kind", "id")
        )
        .groupBy(*by, "kind", bitmap_block_start("id").alias("block"))
        .agg(
            bitmap_agg("id").alias("members"),
            F.sum(mask_customer_rows("revenue")).alias("revenue"),
            F.sum(mask_customer_rows("profit")).alias("profit"),
            F.sum(mask_customer_rows("profit_margin")).alias("margin_sum"),
            count(mask_customer_rows("profit_margin")).alias("margin_count"),
            count(mask_customer_rows("transaction_id")).alias("transactions"),
        )
    )


def roll_up_summaries(summaries: DataFrame, groups: Sequence[Column]) -> DataFrame:
    """Merge every summary into each of ``groups``, structs whose fields become the group columns.

    Rows are repartitioned by block before being exploded, so no further shuffle is needed.
    """
    exploded = summaries.repartition("kind", "block").select(
        inline(array(*groups)), "kind", "block", "members", *_ADDITIVE_MEASURES
    )
    return combine_summaries(exploded)


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries that share the same grouping keys."""
    return summaries.groupBy(
        *summaries.drop("members", *_ADDITIVE_MEASURES).columns
    ).agg(
        bit_or("members").alias("members"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
    )


def compute_summary_metrics(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the six daily measures per group.

    With no non-null values, sums and means are null and counts are 0.
    """

    def count_distinct_ids(id_kind: int) -> Column:
        cardinality = when(col("kind") == id_kind, bit_count("members"))
        return coalesce(F.sum(cardinality), lit(0))

    return summaries.groupBy(*by).agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("profit").cast("double").alias("total_profit"),
        try_divide(F.sum("margin_sum"), F.sum("margin_count")).alias(
            "avg_profit_margin"
        ),
        F.sum("transactions").alias("transaction_count"),
        count_distinct_ids(_PRODUCT).alias("unique_products"),
        count_distinct_ids(_CUSTOMER).alias("unique_customers"),
    )
