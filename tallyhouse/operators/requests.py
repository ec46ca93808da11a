"""Batch processing of a log of report requests.

To avoid a cross join with all days or products, each request is exploded into the row positions
it needs, which are then resolved with an equi-join. The cost scales with the output size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    isnan,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import explode_sequence, add_window_columns
from tallyhouse.operators.reports import DEFAULT_DAYS, DEFAULT_TOP_N, rank_by_revenue
from tallyhouse.sources.scratch import materialize


def answer_product_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``top_n`` products and their ``revenue_rank`` for each ``products`` request."""
    product_requests = requests.filter(col("report") == "products").select(
        "request_id", coalesce("top_n", lit(DEFAULT_TOP_N)).alias("top_n")
    )
    max_top_n = product_requests.agg(F.max("top_n")).first()[0] or 0
    ranking = materialize(rank_by_revenue(products, max_top_n))
    capped_requests = product_requests.withColumn(
        "top_n", least("top_n", lit(ranking.count()))
    )
    requested_ranks = explode_sequence(capped_requests, "top_n", "place").select(
        "request_id", col("place").cast("int").alias("revenue_rank")
    )
    return join_lookup(requested_ranks, ranking, ["revenue_rank"]).select(
        "request_id", *ranking.columns
    )


def answer_daily_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the daily report rows and their ``row_position`` for each ``daily`` request.

    A threshold always selects the top k days by revenue, for some k. Requests with the same k share
    one list sorted by descending date, built only up to the largest result size among them.
    """
    daily_requests = (
        requests.filter(col("report") == "daily")
        .select(
            "request_id",
            coalesce("day_count", lit(DEFAULT_DAYS)).alias("day_count"),
            coalesce("min_revenue", lit(float("-inf"))).alias("threshold"),
        )
        .filter(~isnan("threshold"))
    )
    ranked = _rank_days_and_thresholds(
        materialize(daily), daily_requests.select("threshold").distinct()
    )
    qualifying_counts = ranked.filter("threshold IS NOT NULL").select(
        "threshold", "strongest"
    )
    days = ranked.filter("threshold IS NULL").select(
        col("strongest").alias("strength"), *daily.columns
    )

    day_count = col("day_count")
    available = col("strongest")
    length = when(day_count < 0, available + day_count).otherwise(
        least(day_count, available)
    )
    result_lengths = join_lookup(
        daily_requests, qualifying_counts, ["threshold"]
    ).select("request_id", "strongest", length.alias("length"))
    max_lengths = result_lengths.groupBy("strongest").agg(
        F.max("length").alias("length")
    )
    latest_days = materialize(_get_latest_qualifying_days(days, max_lengths))
    requested_positions = explode_sequence(result_lengths, "length", "place").select(
        "request_id", "strongest", col("place").cast("int").alias("row_position")
    )
    return join_lookup(
        requested_positions, latest_days, ["strongest", "row_position"]
    ).select("request_id", "row_position", *daily.columns)


def _get_latest_qualifying_days(days: DataFrame, max_lengths: DataFrame) -> DataFrame:
    """For each k in ``strongest``, return the latest ``length`` of the top k days by revenue.

    As in a Fenwick tree, the top k days decompose into one range of revenue ranks per set bit of k.
    Each range is sorted by date once. The prefixes of these sorted runs are then merged for each k
    and numbered by ``row_position``.
    """
    levels = explode(sequence(lit(0), lit(days.count().bit_length())))
    date_desc = desc_nulls_last("date")
    run_window = Window.partitionBy("level", "run").orderBy(date_desc)
    sorted_runs = (
        days.withColumn("level", levels)
        .withColumn("run", expr("shiftright(strength - 1, level) + 1"))
        .filter("run % 2 = 1")
        .withColumn("nth", row_number().over(run_window))
    )
    run_prefixes = (
        max_lengths.withColumn("level", levels)
        .withColumn("run", expr("shiftright(strongest, level)"))
        .filter("run % 2 = 1")
        .withColumn("depth", expr("least(length, shiftleft(1L, level))"))
    )
    position = row_number().over(Window.partitionBy("strongest").orderBy(date_desc))
    return (
        explode_sequence(run_prefixes, "depth", "nth")
        .join(sorted_runs, ["level", "run", "nth"])
        .withColumn("row_position", position)
        .filter("row_position <= length")
        .select("strongest", "row_position", *days.drop("strength").columns)
    )


def _rank_days_and_thresholds(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Union days and thresholds, with a running day count (``strongest``) by descending revenue."""
    is_threshold = col("threshold").isNotNull()
    return materialize(
        add_window_columns(
            daily.unionByName(thresholds, allowMissingColumns=True),
            [-coalesce("threshold", "total_revenue"), is_threshold, "date"],
            running={"strongest": (~is_threshold).cast("int")},
        )
    )
