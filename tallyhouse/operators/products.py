"""Per-product losses, margin percentiles and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, count_if, expr, floor, when

from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import compute_order_statistics
from tallyhouse.sources.scratch import materialize


def find_loss_making_products(sales: DataFrame) -> DataFrame:
    """Find products with a sale below cost, with their total loss and mean and weighted margins."""
    is_loss = col("profit") < 0
    return (
        filter_not_null(sales, "product_id", "profit")
        .groupBy("product_id")
        .agg(
            count("*").alias("costed_count"),
            count_if(is_loss).alias("loss_count"),
            (-F.sum(when(is_loss, col("profit")))).alias("total_loss"),
            avg("profit_margin").alias("avg_profit_margin"),
            (F.sum("profit") / F.sum("revenue")).alias("weighted_margin"),
        )
        .filter(col("loss_count") > 0)
    )


def compute_margin_percentiles(
    sales: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact margin percentiles per product, using linear interpolation."""
    ranks, percentiles = {}, []
    for percent in percents:
        rank = (col("value_count") - 1) * percent / 100 + 1
        ranks |= {f"low_{percent}": floor(rank), f"high_{percent}": ceil(rank)}
        low = col(f"low_{percent}")
        high = col(f"high_{percent}")
        interpolated = low * (ceil(rank) - rank) + high * (rank - floor(rank))
        percentiles.append(
            when(low == high, low).otherwise(interpolated).alias(f"margin_p{percent}")
        )
    sales_with_margin = filter_not_null(sales, "product_id", "profit_margin")
    return compute_order_statistics(
        sales_with_margin, "product_id", "profit_margin", ranks
    ).select("product_id", col("value_count").alias("costed_count"), *percentiles)


def find_outlier_sales(sales: DataFrame, multiplier: float = 5.0) -> DataFrame:
    """Find sales with revenue above ``multiplier`` times their product's exact lower median."""
    product_sales = filter_not_null(sales, "product_id").select(
        "transaction_id", "product_id", "customer_id", "revenue"
    )
    ranks = {
        "median_revenue": expr("(value_count + 1) div 2"),
        "greatest": col("value_count"),
    }
    revenue = col("revenue").cast("double")
    median = col("median_revenue").cast("double")
    products_with_outliers = (
        compute_order_statistics(product_sales, "product_id", "revenue", ranks)
        .filter(col("greatest") > multiplier * median)
        .select("product_id", "median_revenue")
    )
    return (
        join_lookup(product_sales, materialize(products_with_outliers), ["product_id"])
        .filter(revenue > multiplier * median)
        .select(
            *product_sales.columns,
            "median_revenue",
            (revenue / median).alias("times_median"),
        )
    )
