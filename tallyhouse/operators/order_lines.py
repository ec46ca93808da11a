"""Build transactions from normalized order, order line and part tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.days import utc_day
from tallyhouse.operators.joins import join_lookups

# The order system records no cost, so it is estimated as this fraction of the retail price.
DEFAULT_COST_RATIO = 0.6


def transactions_from_order_lines(
    lines: DataFrame,
    orders: DataFrame,
    parts: DataFrame,
    cost_ratio: float = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Build one transaction per line with a matching order and part, using the order key as id."""
    prices = parts.select(_id("p_partkey", "product_id"), "p_retailprice")
    order_headers = orders.select(
        _id("o_orderkey", "transaction_id"),
        _id("o_custkey", "customer_id"),
        "o_orderdate",
    )
    lines = lines.select(
        _id("l_orderkey", "transaction_id"),
        _id("l_partkey", "product_id"),
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("revenue"),
        "l_quantity",
    )
    is_timestamp = dict(orders.dtypes)["o_orderdate"] == "timestamp"
    order_day = (
        utc_day("o_orderdate") if is_timestamp else col("o_orderdate").cast("date")
    )
    return join_lookups(
        lines, {"product_id": prices, "transaction_id": order_headers}
    ).select(
        "transaction_id",
        "product_id",
        "customer_id",
        "revenue",
        (cost_ratio * col("l_quantity") * col("p_retailprice")).alias("cost"),
        col("o_orderdate").alias("timestamp"),
        order_day.cast("string").alias("date"),
    )


def _id(column: str, alias: str) -> Column:
    return col(column).cast("long").alias(alias)
