"""Rollups of enriched sales by day, product and customer, and table-level counts.

Each uses partial aggregation before the shuffle. Distinct counts first group by the counted id
as well, which spreads a skewed day or customer across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.amounts import is_valid_sale
from tallyhouse.functions.measures import product_measures, sum_or_zero
from tallyhouse.operators.enrich import enrich, filter_not_null
from tallyhouse.operators.summaries import summarize, compute_summary_metrics

# Assumed uncompressed size of a transaction, used for capacity planning.
ASSUMED_BYTES_PER_ROW = 1000


def daily_metrics(sales: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Compute daily revenue, profit, mean margin, count and exact distinct products and customers.

    Dates are compared as exact strings, and null dates form their own group. The margin is the
    unweighted mean of per-sale margins. Sales with a null id are summed but not counted.
    """
    return compute_summary_metrics(summarize(sales, by), by)


def product_metrics(sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, profit, count and mean margin by product and any ``within`` columns."""
    return (
        filter_not_null(sales, "product_id")
        .groupBy(*within, "product_id")
        .agg(*product_measures())
    )


def compute_customer_metrics(sales: DataFrame) -> DataFrame:
    """Compute the product measures, distinct products and first and last sale time per customer.

    Distinct products are counted separately from (customer, product) id pairs. This reads the ids
    twice, but a single aggregation would shuffle every measure with every pair. The counts are then
    unioned with the sales as otherwise null rows, which the other aggregates ignore.
    """
    sales = filter_not_null(sales, "customer_id")
    product_counts = sales.groupBy("customer_id").agg(
        count_distinct("product_id").alias("_products")
    )
    return (
        sales.unionByName(product_counts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *product_measures(),
            coalesce(F.sum("_products"), lit(0)).alias("unique_products"),
            F.min("timestamp").alias("first_sale"),
            F.max("timestamp").alias("last_sale"),
        )
    )


def compute_net_revenue(transactions: DataFrame) -> DataFrame:
    """Per date, the revenue of the valid sales less the refunds, which the daily metrics omit."""
    is_refund = col("revenue") < 0
    gross = col("gross_revenue")
    refunded = col("refunded_revenue")
    return (
        transactions.filter(is_valid_sale() | is_refund)
        .groupBy("date")
        .agg(
            sum_or_zero(when(~is_refund, col("revenue"))).alias("gross_revenue"),
            count_if(is_refund).alias("refund_count"),
            sum_or_zero(when(is_refund, -col("revenue"))).alias("refunded_revenue"),
        )
        .withColumn("net_revenue", gross - refunded)
        .withColumn("refund_share", try_divide(refunded, gross))
    )


def compute_control_totals(transactions: DataFrame, by: str) -> DataFrame:
    """Compute a load's control totals per ``by`` value: rows, valid sales and their revenue."""
    return transactions.groupBy(by).agg(
        count("*").alias("record_count"),
        count_if(is_valid_sale()).alias("valid_count"),
        sum_or_zero(when(is_valid_sale(), col("revenue"))).alias("total_revenue"),
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``record_count``."""
    return df.agg(count("*").alias("record_count"))


def count_valid_sales(transactions: DataFrame) -> DataFrame:
    """Return a single row with the number of valid sales. Only the revenue column is read."""
    return count_rows(enrich(transactions))


def estimate_size(
    df: DataFrame, bytes_per_row: int = ASSUMED_BYTES_PER_ROW
) -> DataFrame:
    """Return a single row with the record count and the size in MiB at ``bytes_per_row``."""
    return count_rows(df).withColumn(
        "approx_size_mb", col("record_count") * bytes_per_row / 2**20
    )


def compute_row_reduction(raw: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return a single row with the rollup's percentage row reduction (null for empty input)."""
    counts = raw.agg(count("*").alias("original_count")).withColumn(
        "metrics_count", count_rows(rollup).scalar()
    )
    row_ratio = try_divide("metrics_count", "original_count")
    return counts.withColumn("reduction_pct", 100 * (1 - row_ratio))
