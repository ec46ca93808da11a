"""Aggregate measures over enriched sales, shared by the batch and streaming rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit


def sum_or_zero(amount_col: Column | str) -> Column:
    """Return the sum as a double, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount_col).cast("double"), lit(0.0))


def daily_measures() -> list[Column]:
    """Return the revenue, profit, average margin and transaction count aggregates.

    Sums and averages are null if there are no non-null values. The margin is the unweighted mean
    of per-sale margins, not total profit over total revenue. Sales with a null transaction id are
    included in the sums but not in the count.
    """
    return [
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("profit").cast("double").alias("total_profit"),
        avg("profit_margin").alias("avg_profit_margin"),
        count("transaction_id").alias("transaction_count"),
    ]


def product_measures() -> list[Column]:
    """Return the daily measures in product report form: sums default to 0 and margin comes last."""
    return [
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("profit").alias("total_profit"),
        count("transaction_id").alias("transaction_count"),
        avg("profit_margin").alias("avg_profit_margin"),
    ]
