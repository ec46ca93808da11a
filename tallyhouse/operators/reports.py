"""The daily and top-product analytical reports and their variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    desc_nulls_last,
    least,
    lit,
    row_number,
)

from tallyhouse.functions.measures import product_measures
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.ordering import (
    compute_order_statistics,
    add_window_columns,
    get_top_n_per_group,
)
from tallyhouse.operators.rollups import product_metrics
from tallyhouse.schemas import DAILY_METRICS, PRODUCT_METRICS, conform_to_schema
from tallyhouse.sources.scratch import materialize

# Default report sizes, used when a request does not specify one.
DEFAULT_DAYS = 7
DEFAULT_TOP_N = 10

_SMALL_TOP_N_THRESHOLD = 1_000
_MAX_SINGLE_TASK_VALUES = 100_000


def filter_by_min_revenue(
    daily: DataFrame, min_revenue: float | Column | None = None
) -> DataFrame:
    """Keep days with revenue of at least ``min_revenue``. Only ``None``, not 0, disables this."""
    return (
        daily
        if min_revenue is None
        else daily.filter(col("total_revenue") >= min_revenue)
    )


def filter_days_above_median(daily: DataFrame) -> DataFrame:
    """Keep days with revenue at or above the median (the lower median for an even count)."""
    # Recomputing floating-point sums in a different order could filter out the median day itself.
    daily = materialize(daily)
    if daily.count() <= _MAX_SINGLE_TASK_VALUES:
        median = daily.selectExpr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY total_revenue)"
        )
    else:
        median_rank = {"median": ceil(col("value_count") / 2)}
        single_group = daily.withColumn("all", lit(0))
        median = compute_order_statistics(
            single_group, "all", "total_revenue", median_rank
        ).select("median")
    return filter_by_min_revenue(daily, median.scalar())


def sort_by_date_desc(daily: DataFrame) -> DataFrame:
    """Sort by the date string in descending order, nulls last."""
    return daily.orderBy(desc_nulls_last("date"))


def get_latest_days(daily: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Return the latest ``days`` rows, or all but the oldest k for -k. Dates may have gaps."""
    if days >= 0:
        return sort_by_date_desc(daily).limit(days)
    return sort_by_date_desc(daily.orderBy(asc_nulls_first("date")).offset(-days))


def build_daily_report(
    daily: DataFrame, days: int = DEFAULT_DAYS, min_revenue: float | None = None
) -> DataFrame:
    """Return the latest days with revenue of at least ``min_revenue``, newest first."""
    return get_latest_days(
        filter_by_min_revenue(conform_to_schema(daily, DAILY_METRICS), min_revenue),
        days,
    )


def get_top_by_revenue(products: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return up to ``top_n`` products by descending revenue, breaking ties by ascending id."""
    return products.orderBy(*_revenue_sort_order()).limit(max(top_n, 0))


def rank_by_revenue(products: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``get_top_by_revenue`` rows with a 1-based ``revenue_rank`` as the first column.

    A small ``top_n`` is selected from each task's local top rows. A large one uses a parallel sort.
    """
    if top_n <= _SMALL_TOP_N_THRESHOLD:
        rank = row_number().over(Window.orderBy(*_revenue_sort_order()))
        ranked = get_top_by_revenue(products, top_n).withColumn("revenue_rank", rank)
    else:
        ranked = add_window_columns(
            materialize(products),
            _revenue_sort_order(),
            running={"revenue_rank": lit(1)},
        ).filter(col("revenue_rank") <= top_n)
    return ranked.select(col("revenue_rank").cast("int"), *products.columns)


def build_product_report(sales: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top products by revenue from an extract or the full table of enriched sales."""
    return get_top_by_revenue(
        conform_to_schema(product_metrics(sales), PRODUCT_METRICS), top_n
    )


def get_top_products_per_day(sales: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each date's top products with their share of that date's total revenue.

    The total includes sales with a null product id.
    """
    daily_products = sales.groupBy("date", "product_id").agg(*product_measures())
    daily_products = materialize(
        daily_products.select(
            "date", "product_id", "total_revenue", "transaction_count"
        )
    )
    products = filter_not_null(daily_products, "product_id")
    top_products = get_top_n_per_group(
        products, ["date"], _revenue_sort_order(), top_n, "revenue_rank"
    )
    daily_totals = (
        daily_products.groupBy("date").sum("total_revenue").toDF("day", "day_revenue")
    )
    return top_products.join(daily_totals, col("date").eqNullSafe(col("day"))).select(
        "date",
        "revenue_rank",
        "product_id",
        "total_revenue",
        "transaction_count",
        (col("total_revenue") / col("day_revenue")).alias("day_share"),
    )


def compute_product_revenue_share(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their individual and cumulative revenue shares."""
    products = (
        filter_not_null(sales, "product_id")
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    revenue = col("total_revenue")
    ranked = add_window_columns(
        materialize(products),
        _revenue_sort_order(),
        running={"revenue_rank": lit(1), "revenue_so_far": revenue},
        totals={"all_revenue": revenue},
    )
    cumulative_share = least(col("revenue_so_far") / col("all_revenue"), lit(1.0))
    return ranked.select(
        "product_id",
        "revenue_rank",
        "total_revenue",
        (revenue / col("all_revenue")).alias("revenue_share"),
        cumulative_share.alias("cumulative_share"),
    )


def _revenue_sort_order() -> list[Column]:
    return [-col("total_revenue"), col("product_id")]
