"""Sale validation and profit expressions. NaN amounts are always treated as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, try_divide, when


def nan_to_null(amount_col: str) -> Column:
    """Replace NaN with null, since a single NaN would make any sum over it NaN."""
    return when(~isnan(amount_col), col(amount_col))


def is_finite(amount_col: str) -> Column:
    """Return true where the amount is neither infinite nor NaN."""
    return F.abs(amount_col) < float("inf")


def is_valid_sale() -> Column:
    """Return true where revenue is positive, and false or null otherwise.

    Spark orders NaN above every number, so NaN needs an explicit check. The comparison is kept as
    a separate predicate so that it is pushed down to the Parquet scan.
    """
    return (col("revenue") > 0) & ~isnan("revenue")


def rejection_reason() -> Column:
    """Return the reason a row is not a valid sale, or null if it is valid."""
    revenue = nan_to_null("revenue")
    return (
        when(revenue.isNull(), "missing_revenue")
        .when(revenue == 0, "zero_revenue")
        .when(revenue < 0, "negative_revenue")
    )


def profit() -> Column:
    """Return revenue minus cost in the input data type, or null if cost is missing."""
    return col("revenue") - nan_to_null("cost")


def profit_margin() -> Column:
    """Return profit over revenue as a double, or null if cost is missing or revenue is zero."""
    return try_divide(profit().cast("double"), col("revenue").cast("double"))
