"""Synthetic transaction data for demos and load tests."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallyhouse.functions.days import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    format_local_date,
)
from tallyhouse.functions.draws import uniform_draw

# Default cardinalities and amount ranges of the synthetic dataset.
DEFAULT_ROWS = 1_000_000
DEFAULT_PRODUCTS = 50
DEFAULT_CUSTOMERS = 2_000
REVENUE_RANGE = (5, 105)
COST_RANGE = (3, 63)


def generate_synthetic_transactions(
    spark: SparkSession,
    rows: int = DEFAULT_ROWS,
    *,
    products: int = DEFAULT_PRODUCTS,
    customers: int = DEFAULT_CUSTOMERS,
    run_time: dt.datetime | None = None,
    days: int = 1,
    seed: int | None = None,
) -> DataFrame:
    """Generate transactions with product, customer and amounts sampled uniformly and independently.

    IDs are sequential from 0. Every timestamp is ``run_time`` (default: now) unless ``days`` > 1,
    in which case rows are distributed round-robin over that many days ending at ``run_time``. The
    same seed produces the same data on any cluster. If omitted, a seed is chosen once on the
    driver, so task retries remain deterministic.
    """
    if rows < 0 or min(products, customers, days) < 1:
        raise ValueError(
            "rows must be at least 0; products, customers and days at least 1"
        )
    if seed is None:
        seed = secrets.randbits(63)

    def random_column(name: str, low: int, high: int, data_type: str) -> Column:
        return (
            (low + (high - low) * uniform_draw("id", seed, name))
            .cast(data_type)
            .alias(name)
        )

    timestamp = lit(run_time or dt.datetime.now(dt.UTC))
    if days > 1:
        offset_micros = col("id") % days * (SECONDS_PER_DAY * MICROS_PER_SECOND)
        timestamp = timestamp_micros(unix_micros(timestamp) - offset_micros)
    return spark.range(rows).select(
        col("id").alias("transaction_id"),
        random_column("product_id", 0, products, "int"),
        random_column("customer_id", 0, customers, "int"),
        random_column("revenue", *REVENUE_RANGE, "float"),
        random_column("cost", *COST_RANGE, "float"),
        timestamp.alias("timestamp"),
        format_local_date(timestamp).alias("date"),
    )
