"""Revenue and demand forecasts, with post-cutoff actuals for backtesting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    median,
    nth_value,
    percentile,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.amounts import is_finite
from tallyhouse.functions.days import utc_day
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.trends import compute_daily_revenue
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 28
SEASONAL_VARIATION = 0.15


def forecast_daily_revenue(
    sales: DataFrame,
    cutoff: dt.date,
    horizon: int = HORIZON_DAYS,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return predicted and actual revenue for ``horizon`` days starting at the cutoff.

    The prediction is a level times a weekday factor, both fitted on pre-cutoff data. Each factor
    is the median ratio of that weekday's revenue to its week's median. The level is the weighted
    median of deseasonalised revenue over all trading days, with weights that halve every
    ``half_life_days`` before the latest one. Medians make the forecast robust to outliers such as
    promotions and outages.
    """
    daily = materialize(compute_daily_revenue(sales)).withColumn(
        "weekday", weekday("sale_day")
    )
    history = daily.filter((col("sale_day") < cutoff) & is_finite("total_revenue"))
    revenue = col("total_revenue")

    week_window = Window.partitionBy(floor(datediff("sale_day", lit(cutoff)) / 7))
    weekday_factors = (
        history.withColumn("ratio", revenue / median(revenue).over(week_window))
        .groupBy("weekday")
        .agg(median("ratio").alias("factor"))
    )
    age = datediff(history.agg(F.max("sale_day")).scalar(), "sale_day")
    level = (
        history.withColumn("weight", floor(1e12 * F.pow(0.5, age / half_life_days)) + 1)
        .join(weekday_factors, "weekday")
        .agg(
            coalesce(percentile(revenue / col("factor"), 0.5, col("weight")), lit(0.0))
        )
    )

    forecast_date = date_add(lit(cutoff), col("id").cast("int"))
    return (
        sales.sparkSession.range(0, horizon, numPartitions=1)
        .select(
            forecast_date.alias("sale_day"), weekday(forecast_date).alias("weekday")
        )
        .join(daily.drop("weekday"), "sale_day", "left")
        .join(weekday_factors, "weekday", "left")
        .select(
            "sale_day",
            coalesce(revenue, lit(0.0)).alias("actual_revenue"),
            (level.scalar() * coalesce("factor", lit(1.0))).alias("predicted_revenue"),
        )
    )


def forecast_product_demand(
    sales: DataFrame,
    cutoff: dt.date,
    horizon: int = HORIZON_DAYS,
    half_life_days: float = 35.0,
) -> DataFrame:
    """Return predicted, previous and actual sales counts per product over ``horizon`` days.

    A product's daily rate is an exponentially weighted mean over the period since its first sale,
    with a minimum period of one horizon. Its peak week is first capped relative to its second
    highest, so that a one-off spike does not inflate the forecast. The long-term mean is clamped to
    the last horizon's count plus or minus random and seasonal variation, since a larger difference
    indicates a shift in demand. The prediction is the median of a Poisson distribution at the
    resulting rate, which minimises the absolute error.
    """
    age = col("age")
    decay = 0.5 ** (1 / half_life_days)
    weekly_counts = (
        filter_not_null(sales, "product_id", "timestamp")
        .withColumn("age", datediff(lit(cutoff), utc_day("timestamp")))
        .groupBy("product_id", greatest(ceil(age / 7), lit(0)))
        .agg(
            F.max(age).alias("age"),
            count_if(age >= 1).alias("past"),
            count_if(age.between(1, horizon)).alias("previous"),
            count_if(age.between(1 - horizon, 0)).alias("actual"),
            F.sum(when(age >= 1, F.pow(lit(decay), age - 1))).alias("weighted"),
        )
    )

    rank_window = Window.partitionBy("product_id").orderBy(desc("past"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_cap = _count_bounds(nth_value("past", 2).over(full_window))[1]
    cap_factor = when(
        F.max(age).over(full_window) > horizon, try_divide(weekly_cap, "past")
    )
    cap_factor = least(cap_factor, lit(1.0)).alias("kept")

    weighted_days = (1 - F.pow(lit(decay), greatest(F.max(age), lit(horizon)))) / (
        1 - decay
    )
    long_term_mean = horizon * F.sum(col("kept") * col("weighted")) / weighted_days
    lower_bound, upper_bound = _count_bounds(F.sum(col("kept") * col("previous")))
    expected = least(greatest(long_term_mean, lower_bound), upper_bound)
    return (
        weekly_counts.select("*", cap_factor)
        .groupBy("product_id")
        .agg(
            F.sum("past").alias("past"),
            F.sum("previous").alias("previous_count"),
            F.sum("actual").alias("actual_count"),
            floor(expected + 1 / 3).cast("double").alias("predicted_count"),
        )
        .filter(col("past") > 0)
        .drop("past")
    )


def _count_bounds(count: Column) -> tuple[Column, Column]:
    """Return bounds allowing for three Poisson standard deviations plus seasonal variation."""
    tolerance = 3 * sqrt(count + 1) + SEASONAL_VARIATION * count
    return count - tolerance, count + tolerance
