"""Extracts and samples of the sales."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    exists,
    explode,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.functions.draws import content_hash, uniform_draw
from tallyhouse.operators.enrich import filter_not_null
from tallyhouse.operators.joins import can_broadcast, join_lookup
from tallyhouse.operators.ordering import explode_sequence
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import materialize

# The number of enriched sales in an extract.
EXTRACT_ROWS = 100

_MAX_COPIES_WITHOUT_SHUFFLE = 1_000


def take_rows(df: DataFrame, n: int = EXTRACT_ROWS) -> DataFrame:
    """Return ``n`` arbitrary rows, scanning only as much as needed. Intended for small ``n``.

    Writing ``df.limit(n)`` would start a task for every file split; ``take`` starts with one.
    """
    # Collect timestamps as epoch microseconds to avoid time zone conversion.
    columns = [
        unix_micros(name) if dtype == "timestamp" else name for name, dtype in df.dtypes
    ]
    return create_literal_df(
        df.sparkSession, df.select(*columns).take(n), df.schema
    ).coalesce(1)


def take_ordered_rows(
    df: DataFrame, order_by: Sequence[str], n: int = EXTRACT_ROWS
) -> DataFrame:
    """Return the first ``n`` rows, ascending with nulls last. Repeatable, but needs a full scan."""
    return df.orderBy(*map(asc_nulls_last, order_by)).limit(n)


def sample_rows_per_day(
    sales: DataFrame,
    row_key: Column | None = None,
    n: int = EXTRACT_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample exactly ``n`` sales per date, or all of them if the date has fewer.

    The sample depends only on the rows and the seed, not on row order or file layout. A unique
    ``row_key`` avoids the shuffle needed to distinguish duplicates. The rows with the lowest random
    values are selected. Each date's row count gives a cutoff for those values, so only a small
    multiple of ``n`` rows needs to be sorted.
    """
    # With this many candidates expected, the probability of getting fewer than n is below 1e-20.
    expected_candidates = n + 10 * math.sqrt(n) + 50
    draw_uniform = partial(uniform_draw, seed=seed, purpose="extract")
    day_key = xxhash64("date")
    daily_counts = materialize(
        sales.groupBy(day_key.alias("_day")).agg(count("*").alias("_size"))
    )

    def with_daily_count(rows: DataFrame) -> DataFrame:
        return join_lookup(
            rows.withColumn("_day", day_key), daily_counts, ["_day"]
        ).drop("_day")

    def is_candidate(key: Column | str) -> Column:
        return draw_uniform(key) * col("_size") < expected_candidates

    keyed = _with_row_keys(
        sales,
        row_key,
        sales.columns,
        lambda rows: _count_candidates(with_daily_count(rows), is_candidate),
    )
    candidates = (
        with_daily_count(keyed)
        .filter(is_candidate("_key"))
        .withColumn("_draw", draw_uniform("_key"))
    )

    date_window = Window.partitionBy("date")
    has_enough_candidates = count("*").over(date_window) >= least("_size", lit(n))
    rank = when(
        has_enough_candidates, row_number().over(date_window.orderBy("_draw"))
    ).otherwise(raise_error("too few rows were drawn: the row key is not unique"))
    return (
        candidates.withColumn("_place", rank)
        .filter(col("_place") <= n)
        .select(*sales.columns)
    )


def estimate_product_revenue(
    sales: DataFrame,
    row_key: Column | None = None,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate each product's sale count and revenue from a Bernoulli sample.

    Each row, including each duplicate, is sampled independently with probability
    1/``downsample_factor``. See ``sample_rows_per_day`` for ``row_key``.
    """
    keyed = _with_row_keys(
        filter_not_null(sales, "product_id"), row_key, ["product_id", "revenue"]
    )
    sampled = keyed.filter(uniform_draw("_key", seed, "sample") < 1 / downsample_factor)
    return sampled.groupBy("product_id").agg(
        count("*").alias("sampled_count"),
        (count("*") * downsample_factor).alias("estimated_count"),
        (F.sum("revenue") * downsample_factor).alias("estimated_revenue"),
    )


def _count_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))


def _count_candidates(
    rows: DataFrame, is_candidate: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``_count_copies`` to rows with a copy that may be a candidate by key and ``_size``.

    The first copy's key depends only on the row, and content hashes reveal any further copies.
    So only hashes are shuffled to find the duplicated rows with a candidate (a few per date), and
    a broadcast join drops non-candidates during the scan. If there are too many hashes to
    broadcast, the join is not worth its cost and non-candidates are dropped after counting.
    Hash collisions can only add entries to the hash list.
    """

    def is_candidate_copy(copy_number: Column) -> Column:
        return is_candidate(_hash_row_copy(copy_number))

    copy_count = col("_copies")
    exceeds_copy_limit = copy_count > _MAX_COPIES_WITHOUT_SHUFFLE
    may_be_sampled = exceeds_copy_limit | exists(
        sequence(lit(1), copy_count), is_candidate_copy
    )
    duplicates = _count_copies(rows.select("_content", "_size")).filter(
        (copy_count > 1) & may_be_sampled
    )
    duplicate_hashes = materialize(
        duplicates.select("_content").distinct().withColumn("_listed", lit(True))
    )
    if can_broadcast(duplicate_hashes):
        flagged = rows.join(broadcast(duplicate_hashes), "_content", "left")
        rows = flagged.filter(is_candidate_copy(lit(1)) | col("_listed")).select(
            *rows.columns
        )
    return materialize(_count_copies(rows).filter(may_be_sampled))


def _with_row_keys(
    df: DataFrame,
    row_key: Column | None,
    columns: Sequence[str],
    count_copies: Callable[[DataFrame], DataFrame] = _count_copies,
) -> DataFrame:
    """Select ``columns`` and a ``_key``: ``row_key``, or a hash of the full row and copy number.

    Duplicates are counted before the shuffle, and heavily duplicated rows are numbered across
    many tasks. ``count_copies`` may drop rows that the caller does not need.
    """
    if row_key is not None:
        return df.select(*columns, row_key.alias("_key"))
    counted = count_copies(
        df.select(*columns, content_hash(df.columns).alias("_content"))
    )
    within_copy_limit = col("_copies") <= _MAX_COPIES_WITHOUT_SHUFFLE
    locally_exploded = counted.filter(within_copy_limit).withColumn(
        "_copy", explode(sequence(lit(1), "_copies"))
    )
    numbered = locally_exploded.union(
        explode_sequence(counted.filter(~within_copy_limit), "_copies", "_copy")
    )
    return numbered.select(*columns, _hash_row_copy(col("_copy")).alias("_key"))


def _hash_row_copy(copy_number: Column) -> Column:
    return xxhash64("_content", copy_number.cast("long"))
