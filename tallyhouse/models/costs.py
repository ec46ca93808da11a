"""Cost imputation, so that sales with a missing cost can be included in profit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, when

from tallyhouse.functions.amounts import is_finite, nan_to_null
from tallyhouse.functions.days import utc_day_start
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

# Each price band spans about 5% in sale amount.
BANDS_PER_LOG_UNIT = 20


def with_estimated_cost(sales: DataFrame, training_sales: DataFrame) -> DataFrame:
    """Add a finite ``estimated_cost`` to valid sales, fitted only on ``training_sales``.

    A discount lowers revenue but not cost, so one cost ratio per product is too coarse. The
    estimate uses the cost-to-revenue ratio for the sale's product and price band. It falls back to
    the product ratio, then to the global ratio, and finally to 0 if there is no training data.
    """
    band_totals = materialize(
        training_sales.filter(is_finite("revenue") & is_finite("cost"))
        .groupBy("product_id", _price_band())
        .agg(F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    )
    ratio = F.sum("cost") / F.sum("revenue")
    by_band = band_totals.selectExpr(
        "product_id", "price_band", "cost / revenue AS band_ratio"
    )
    by_product = materialize(
        band_totals.groupBy("product_id").agg(ratio.alias("product_ratio"))
    )

    banded = sales.select("*", _price_band())
    joined = join_lookup(banded, by_product, ["product_id"], "left")
    joined = join_lookup(
        joined, by_band, ["product_id", "price_band"], "left", skewed_like=banded
    )
    best_ratio = coalesce(
        "band_ratio", "product_ratio", band_totals.agg(ratio).scalar()
    )
    estimate = when(is_finite("revenue"), col("revenue") * best_ratio)
    return joined.select(
        *sales.columns, coalesce(estimate, lit(0.0)).alias("estimated_cost")
    )


def estimate_costs_after(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on pre-cutoff sales with a known cost and estimate the cost of all other sales."""
    is_training = nan_to_null("cost").isNotNull() & (
        col("timestamp") < utc_day_start(cutoff)
    )
    return with_estimated_cost(
        sales.filter(~is_training.eqNullSafe(True)), sales.filter(is_training)
    )


def _price_band() -> Column:
    return floor(log("revenue") * BANDS_PER_LOG_UNIT).alias("price_band")
