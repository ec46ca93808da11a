"""Customer acquisition, retention and spend metrics.

Per-customer windows run only after sales are aggregated to one row per day or month, so window
partitions stay small even for a hot key such as a shared walk-in account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    posexplode,
    trunc,
    unix_micros,
    when,
)

from tallyhouse.functions.days import MICROS_PER_SECOND, utc_day
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.enrich import filter_not_null, filter_valid_dates
from tallyhouse.operators.ordering import compute_order_statistics, add_window_columns
from tallyhouse.sources.scratch import materialize


def new_and_returning(sales: DataFrame) -> DataFrame:
    """Compute daily customer counts and revenue, split by new (first day) and returning."""
    is_new = col("is_new")
    revenue = col("revenue")
    first_day = F.min("sale_day").over(Window.partitionBy("customer_id"))
    return (
        filter_valid_dates(filter_not_null(sales, "customer_id"))
        .groupBy("customer_id", "sale_day")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("is_new", col("sale_day") == first_day)
        .groupBy("sale_day")
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            sum_or_zero(when(is_new, revenue)).alias("new_revenue"),
            sum_or_zero(when(~is_new, revenue)).alias("returning_revenue"),
        )
        .withColumn(
            "customers_to_date", F.sum("new_customers").over(Window.orderBy("sale_day"))
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the UTC month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_not_null(sales, "customer_id", "timestamp")
        .groupBy("customer_id", trunc(utc_day("timestamp"), "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "total_revenue",
        )
    )


def rfm_metrics(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each customer's days from last sale to ``as_of``, checkout count and revenue."""
    return (
        filter_not_null(sales, "customer_id", "timestamp")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), utc_day(F.max("timestamp"))).alias("recency_days"),
            count_distinct("timestamp").alias("checkout_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: dt.date, levels: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to ``levels`` by quantile.

    A customer above the k/levels quantile outranks at least that fraction of customers, so a few
    exact cutoffs determine every score, and tied values get the same score.
    """
    customers = materialize(rfm_metrics(sales, as_of))
    metrics = {
        "recency_score": (-col("recency_days")).cast("double"),
        "frequency_score": col("checkout_count").cast("double"),
        "revenue_score": col("total_revenue").cast("double"),
    }
    ranks = {
        f"cut_{k}": expr(f"({k} * value_count + {levels - 1}) div {levels}")
        for k in range(1, levels)
    }
    unpivoted = customers.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    quantiles = compute_order_statistics(unpivoted, "measure", "merit", ranks)
    cutoffs = {row.measure: row for row in quantiles.collect()}

    scores = {}
    for index, (name, metric) in enumerate(metrics.items()):
        exceeded = (
            [(metric > cutoffs[index][cutoff]).cast("int") for cutoff in ranks]
            if cutoffs
            else []
        )
        scores[name] = sum(exceeded, lit(1))
    return customers.withColumns(scores)


def purchase_history(sales: DataFrame) -> DataFrame:
    """Number each customer's checkouts by time, adding running revenue and time since the last."""
    checkouts = (
        filter_not_null(sales, "customer_id", "timestamp")
        .groupBy("customer_id", col("timestamp").alias("checkout_time"))
        .agg(count("*").alias("line_count"), F.sum("revenue").alias("checkout_revenue"))
    )
    micros = unix_micros("checkout_time")
    return add_window_columns(
        checkouts,
        ["checkout_time"],
        "customer_id",
        running={"checkout_number": lit(1), "running_revenue": col("checkout_revenue")},
        previous={"previous_micros": micros},
    ).select(
        "customer_id",
        "checkout_number",
        "checkout_time",
        "line_count",
        "checkout_revenue",
        "running_revenue",
        ((micros - col("previous_micros")) / MICROS_PER_SECOND).alias(
            "seconds_since_previous"
        ),
    )
