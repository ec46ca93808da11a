"""Trends and anomaly detection on a gap-filled daily revenue time series.

The unpartitioned windows here run after the sales are aggregated to one row per calendar day,
so their input does not grow with the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    trunc,
    try_divide,
    when,
)

from tallyhouse.operators.enrich import filter_valid_dates


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Add a row of nulls for every ``sale_day`` missing between the first and the last."""
    day = col("sale_day")
    fill_end_date = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    value_columns = [name for name in daily.columns if name != "sale_day"]
    return (
        daily.withColumn("_until", fill_end_date)
        .withColumn("_offset", explode(sequence(lit(0), datediff("_until", day))))
        .select(
            date_add(day, "_offset").alias("sale_day"),
            *(
                when(col("_offset") == 0, col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` for each valid ``sale_day`` that has sales."""
    daily_revenue = sales.groupBy("date").agg(F.sum("revenue").alias("total_revenue"))
    return filter_valid_dates(daily_revenue).select("sale_day", "total_revenue")


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue with day-over-day and week-over-week ratios and running totals."""
    revenue = col("total_revenue")
    date_window = Window.orderBy("sale_day")
    month_window = date_window.partitionBy(trunc("sale_day", "month"))
    return _build_revenue_series(sales).withColumns(
        {
            "day_ratio": try_divide(revenue, lag(revenue, 1).over(date_window)),
            "week_ratio": try_divide(revenue, lag(revenue, 7).over(date_window)),
            "month_to_date_revenue": F.sum(revenue).over(month_window),
            "running_revenue": F.sum(revenue).over(date_window),
        }
    )


def detect_revenue_anomalies(
    sales: DataFrame,
    lookback_weeks: int = 4,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each day's revenue with the same-weekday median of the prior ``lookback_weeks``.

    A day is ``low`` below ``min_ratio`` times the median and ``high`` above ``max_ratio`` times
    the median. Days without a full lookback period are excluded.
    """
    revenue = col("total_revenue")
    expected = col("expected_revenue")
    date_window = Window.orderBy("sale_day")
    lagged_revenues = [
        lag(revenue, 7 * week).over(date_window)
        for week in range(1, lookback_weeks + 1)
    ]
    anomaly_label = (
        when(revenue < min_ratio * expected, "low")
        .when(revenue > max_ratio * expected, "high")
        .otherwise("normal")
    )
    return (
        _build_revenue_series(sales)
        .withColumn("earlier", sort_array(array(*lagged_revenues)))
        .filter(col("earlier")[0].isNotNull())
        .withColumn(
            "expected_revenue", _median_of_sorted(col("earlier"), lookback_weeks)
        )
        .select("sale_day", revenue, expected, anomaly_label.alias("verdict"))
    )


def _build_revenue_series(sales: DataFrame) -> DataFrame:
    return fill_missing_dates(compute_daily_revenue(sales)).fillna(
        {"total_revenue": 0.0}
    )


def _median_of_sorted(sorted_values: Column, length: int) -> Column:
    return (sorted_values[(length - 1) // 2] + sorted_values[length // 2]) / 2
