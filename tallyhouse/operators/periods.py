"""Roll up daily metrics to longer periods, with distinct counts over each whole period.

Sales are scanned and pre-aggregated by day once. Only the summaries are replicated across periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, struct

from tallyhouse.functions.days import period_structs
from tallyhouse.operators.enrich import filter_valid_dates
from tallyhouse.operators.summaries import (
    roll_up_summaries,
    summarize,
    compute_summary_metrics,
)
from tallyhouse.operators.trends import fill_missing_dates


def compute_period_metrics(
    sales: DataFrame, grains: Sequence[str] = ("week", "month", "all")
) -> DataFrame:
    """Compute metrics for each ``grain`` and ``period_start`` that has sales with valid dates."""
    daily_summaries = filter_valid_dates(summarize(sales, ["date"]))
    period_summaries = roll_up_summaries(
        daily_summaries, period_structs("sale_day", grains)
    )
    return compute_summary_metrics(period_summaries, ["grain", "period_start"])


def compute_trailing_metrics(sales: DataFrame, days: int = 7) -> DataFrame:
    """Compute metrics over a rolling ``days``-day window ending on each calendar ``sale_day``."""
    window_ends = [
        struct(date_add("sale_day", offset).alias("sale_day")) for offset in range(days)
    ]
    window_summaries = roll_up_summaries(
        filter_valid_dates(summarize(sales, ["date"])), window_ends
    )
    # From here on there is one row per calendar day. Drop windows that end after the last sale.
    last_sale_day = date_sub(F.max("sale_day").over(Window.partitionBy()), days - 1)
    return (
        fill_missing_dates(compute_summary_metrics(window_summaries, ["sale_day"]))
        .withColumn("last_sale_day", last_sale_day)
        .filter("sale_day <= last_sale_day")
        .drop("last_sale_day")
        .fillna(0, ["transaction_count", "unique_products", "unique_customers"])
    )
