"""Repeat purchase propensity model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tallyhouse.functions.days import utc_day
from tallyhouse.models.forecasts import HORIZON_DAYS
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.sources.scratch import materialize


def predict_repeat_purchase(
    sales: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each existing customer's purchase probability within ``horizon`` days of the cutoff.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are known
    before the cutoff, and then applied to the snapshot at the cutoff. The returned ``bought_again``
    is the actual outcome and is never used for training.
    """
    customers = materialize(
        filter_not_null(sales, "customer_id", "timestamp")
        .select("customer_id", datediff(lit(cutoff), utc_day("timestamp")).alias("age"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            _customer_snapshot(col("age") - horizon, horizon).alias("earlier"),
            _customer_snapshot(col("age"), horizon).alias("now"),
        )
    )
    log_odds = _fit_log_odds(customers.select("earlier.*").filter("active_days > 0"))
    return (
        customers.select("customer_id", "now.*")
        .filter("active_days > 0")
        .select(
            "customer_id",
            "bought_again",
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )
    )


def _customer_snapshot(age: Column, horizon: int) -> Column:
    """Aggregate a customer's activity and label, given each visit's age in days at the snapshot."""
    past_age = when(age >= 1, age)
    return struct(
        count(past_age).alias("active_days"),
        count_if(past_age <= horizon).alias("recent_days"),
        F.min(past_age).alias("recency"),
        F.max(past_age).alias("tenure"),
        bool_or(age.between(1 - horizon, 0)).alias("bought_again"),
    )


def _features() -> dict[str, Column]:
    return {
        "log_active_days": log("active_days"),
        "log_recent_days": log1p("recent_days"),
        "log_recency": log("recency"),
        "log_tenure": log("tenure"),
        # Expected number of visits since the last one, at the customer's historical visit rate.
        "log_missed_visits": expr("log1p(recency * (active_days - 1) / tenure)"),
    }


def _fit_log_odds(training_df: DataFrame) -> Column:
    total, positives = training_df.agg(count("*"), count_if("bought_again")).first()
    if positives in (0, total):
        return log(lit((positives + 1) / (total - positives + 1)))

    features = _features()
    labelled = training_df.withColumns(
        {**features, "label": col("bought_again").cast("double")}
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    # This solver takes Newton steps, so it needs far fewer passes over the data than L-BFGS.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        vectors
    )
    terms = zip(features.values(), model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), lit(model.intercept))
