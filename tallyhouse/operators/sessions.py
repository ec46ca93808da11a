"""Sessionization of each customer's sales by inactivity gap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, pmod, unix_micros

from tallyhouse.operators.enrich import filter_not_null

SESSION_GAP = dt.timedelta(minutes=30)
SESSION_SCHEMA = (
    "customer_id bigint, first_sale timestamp, last_sale timestamp, "
    "line_count bigint, total_revenue double"
)


def sessionize_sales(sales: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. Only inactivity strictly longer than ``gap`` ends a session."""
    return merge_sessions(build_partial_sessions(sales, gap), gap)


def build_partial_sessions(
    sales: DataFrame, gap: dt.timedelta = SESSION_GAP
) -> DataFrame:
    """Build one partial session per customer and tumbling window of length ``gap``.

    Sales in the same window always belong to the same session. Aggregating them before sorting
    limits each customer to 48 rows per day at the default gap.
    """
    epoch_micros = unix_micros("timestamp")
    return (
        filter_not_null(sales, "customer_id", "timestamp")
        .groupBy(
            "customer_id",
            (epoch_micros - pmod(epoch_micros, _to_micros(gap))).alias("interval"),
        )
        .agg(
            F.min("timestamp").alias("first_sale"),
            F.max("timestamp").alias("last_sale"),
            count("*").alias("line_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .drop("interval")
    )


def merge_sessions(sessions: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's full or partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_sale")
    previous_end = F.max("last_sale").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_sale") - unix_micros(previous_end)
    return (
        sessions.withColumn("opens", idle_micros > _to_micros(gap))
        .withColumn("session", count_if("opens").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .drop("session")
    )


def _to_micros(gap: dt.timedelta) -> Column:
    return lit(gap // dt.timedelta(microseconds=1))
