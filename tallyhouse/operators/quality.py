"""Data quality checks for the raw table, daily batches and stored rollups."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_subtract,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampType,
)

from tallyhouse.functions.amounts import is_valid_sale, nan_to_null, rejection_reason
from tallyhouse.functions.days import MICROS_PER_SECOND, format_local_date, utc_day
from tallyhouse.functions.id_sets import bitmap_block_start, bitmap_contains, bitmap_agg
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.enrich import filter_valid_sales
from tallyhouse.operators.ordering import add_window_columns
from tallyhouse.operators.summaries import build_id_bitmaps
from tallyhouse.schemas import TRANSACTION_COLUMNS
from tallyhouse.sources.literals import create_literal_df

# Relative tolerance for comparing grand totals.
RECONCILIATION_TOLERANCE = 1e-6

_HISTORY = "history"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, NaN and exact distinct counts, plus its min and max.

    Distinct counts and min/max exclude nulls and NaNs. Min/max are reported for numeric columns
    and for timestamps (as epoch seconds). The table is scanned once.
    """
    float_value = nan_to_null("real")
    has_value = isnotnull("least") | isnotnull(float_value) | isnotnull("text")

    def sum_as(value: Column, name: str) -> Column:
        return F.sum(value).alias(name)

    def aggregate_bound(
        agg_func: Callable[[Column], Column], integer_column: str
    ) -> Column:
        return coalesce(
            agg_func(col(integer_column)).cast("double"), agg_func(float_value)
        )

    profiles = (
        _aggregate_column_values(df)
        .groupBy("position")
        .agg(
            sum_as(col("rows"), "row_count"),
            sum_as(when(~has_value & isnull("real"), col("rows")), "null_count"),
            sum_as(when(isnan("real"), col("rows")), "nan_count"),
            sum_as(when(has_value, col("values")), "distinct_count"),
            aggregate_bound(F.min, "least").alias("min_value"),
            aggregate_bound(F.max, "greatest").alias("max_value"),
        )
    )
    metadata_rows = [
        (
            position,
            field.name,
            MICROS_PER_SECOND if field.dataType == TimestampType() else 1,
        )
        for position, field in enumerate(df.schema)
    ]
    metadata = create_literal_df(
        df.sparkSession, metadata_rows, "position int, column_name string, unit long"
    )
    count_columns = ["row_count", "null_count", "nan_count", "distinct_count"]
    return metadata.join(profiles, "position", "left").select(
        "column_name",
        *(coalesce(name, lit(0)).alias(name) for name in count_columns),
        *((col(name) / col("unit")).alias(name) for name in ("min_value", "max_value")),
    )


def _aggregate_column_values(df: DataFrame) -> DataFrame:
    """Count ``rows`` and distinct ``values`` per column ``position`` and value or integer block.

    Multiple ``count_distinct`` calls would shuffle rows as wide as the table. Instead, each value
    is unpivoted into whichever of three typed columns represents it losslessly.
    """

    def to_typed_struct(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, TimestampType):
            slots = {"whole": unix_micros(value)}
        elif isinstance(field.dataType, IntegralType):
            slots = {"whole": value}
        else:
            slots = {"real" if _is_floating(field) else "text": value}
        types = {"whole": "long", "real": "double", "text": "string"}
        return struct(
            *(lit(slots.get(s)).cast(dtype).alias(s) for s, dtype in types.items())
        )

    return (
        df.select(
            posexplode(array(*map(to_typed_struct, df.schema))).alias(
                "position", "cell"
            )
        )
        .select("position", "cell.*")
        .groupBy("position", bitmap_block_start("whole"), "real", "text")
        .agg(
            count("*").alias("rows"),
            coalesce(bit_count(bitmap_agg("whole")), lit(1)).alias("values"),
            F.min("whole").alias("least"),
            F.max("whole").alias("greatest"),
        )
    )


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def compute_daily_quality_metrics(transactions: DataFrame) -> DataFrame:
    """Per date, how many rows have each of the flaws that distort the daily metrics."""
    issues = {
        "invalid_revenue": rejection_reason().isNotNull(),
        "missing_cost": nan_to_null("cost").isNull(),
        "missing_transaction_id": col("transaction_id").isNull(),
        "missing_product": col("product_id").isNull(),
        "missing_customer": col("customer_id").isNull(),
        "date_mismatch": col("timestamp").isNotNull()
        & ~format_local_date("timestamp").eqNullSafe(col("date")),
    }
    occurrences = col("copies")
    return (
        transactions.groupBy(*TRANSACTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("date")
        .agg(
            F.sum(occurrences).alias("row_count"),
            *(
                F.sum(when(has_issue, occurrences).otherwise(0)).alias(name)
                for name, has_issue in issues.items()
            ),
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )


def find_id_gaps(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum id.

    Ids are shuffled and sorted as bitmaps. A gap ends just before each set bit whose preceding bit
    is unset, and starts after the previous id, which may be in an earlier block.
    """

    def get_max_id(bitmap_sql: str) -> Column:
        return expr(
            f"IF(({bitmap_sql}) != 0, block + (length(bin({bitmap_sql})) - 1), NULL)"
        )

    bitmaps = build_id_bitmaps(df, column)
    blocks = add_window_columns(
        bitmaps, ["block"], previous={"last": get_max_id("members")}
    )
    run_starts = (
        blocks.filter("members != -1 OR last + 1 != block")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("bit_get(members & ~shiftleft(members, 1), bit) = 1")
    )
    previous_id = coalesce(get_max_id("members & ~shiftleft(-1L, bit)"), "last")
    return (
        run_starts.select(
            (previous_id + 1).alias("first_missing"), expr("block + bit AS next_id")
        )
        .filter("first_missing < next_id")
        .select(
            "first_missing",
            (col("next_id") - 1).alias("last_missing"),
            try_subtract("next_id", "first_missing").alias("missing_count"),
        )
    )


def reconcile(
    sales: DataFrame,
    rollups: Mapping[str, DataFrame],
    tolerance: float = RECONCILIATION_TOLERANCE,
) -> DataFrame:
    """Return grand totals for the enriched sales and each rollup, and flag whether they match."""

    def compute_grand_totals(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("record_count"),
            sum_or_zero("total_revenue").alias("total_revenue"),
            sum_or_zero("total_profit").alias("total_profit"),
            coalesce(F.sum("transaction_count"), lit(0)).alias("transaction_count"),
        )

    def get_expected(column: str) -> Column:
        sales_total = when(col("dataset") == "enriched", col(column))
        return F.max(sales_total).over(Window.partitionBy())

    def is_within_tolerance(column: str, rel_tol: float) -> Column:
        difference = F.abs(col(column) - get_expected(column))
        return (col(column) == get_expected(column)) | (
            difference <= rel_tol * F.abs(get_expected(column))
        )

    sale_measures = sales.select(
        col("revenue").alias("total_revenue"),
        col("profit").alias("total_profit"),
        col("transaction_id").isNotNull().cast("long").alias("transaction_count"),
    )
    totals = [
        compute_grand_totals(*item)
        for item in {"enriched": sale_measures, **rollups}.items()
    ]
    return reduce(DataFrame.unionByName, totals).withColumn(
        "balanced",
        is_within_tolerance("transaction_count", 0)
        & is_within_tolerance("total_revenue", tolerance)
        & is_within_tolerance("total_profit", tolerance),
    )


def compute_batch_lateness(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate change counts and revenue by run and days late (0 for the previous day's sales).

    ``known_count`` counts the changes whose transaction id already exists in ``history``.
    """
    changes = batches.select(
        "change_id",
        "run_date",
        "transaction_id",
        (datediff("run_date", utc_day("timestamp")) - 1).alias("days_late"),
        when(is_valid_sale(), col("revenue")).alias("revenue"),
    ).distinct()
    # Pre-aggregate the history to bitmaps and the changes to a few rows per id to avoid join skew.
    changes_per_id = changes.groupBy("run_date", "days_late", "transaction_id").agg(
        count("*").alias("changes"), F.sum("revenue").alias("revenue")
    )
    exists_in_history = bitmap_contains("transaction_id", "members")
    return (
        changes_per_id.withColumn("block", bitmap_block_start("transaction_id"))
        .join(build_id_bitmaps(history, "transaction_id"), "block", "left")
        .groupBy("run_date", "days_late")
        .agg(
            F.sum("changes").alias("change_count"),
            F.sum(when(exists_in_history, col("changes")).otherwise(0)).alias(
                "known_count"
            ),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def compute_revenue_drift(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Return each run's mean sale amount and exact Kolmogorov-Smirnov distance to the history.

    Both sides are aggregated to a count per amount. Two empirical CDFs differ most at, or just
    below, a step of one of them, so each run is compared with the history only at its own amounts.
    The history is padded with zero counts at those amounts to allow an equi-join.
    """
    series = col("series")
    sale_count = col("sales")
    batch_sales = filter_valid_sales(batches)
    revenue_counts = (
        batch_sales.selectExpr(
            "CAST(run_date AS STRING) AS series", "revenue", "1 AS sales"
        )
        .union(batch_sales.select(lit(_HISTORY), "revenue", lit(0)))
        .union(filter_valid_sales(history).select(lit(_HISTORY), "revenue", lit(1)))
        .groupBy("series", "revenue")
        .agg(F.sum(sale_count).alias("sales"))
    )
    cdfs = add_window_columns(
        revenue_counts,
        ["revenue"],
        "series",
        running={"so_far": sale_count},
        totals={"size": sale_count},
    ).withColumns(
        {
            "up_to": try_divide("so_far", "size"),
            "below": try_divide(col("so_far") - sale_count, "size"),
        }
    )
    history_cdf = cdfs.filter(series == _HISTORY)
    mean_revenue = F.sum(col("revenue").cast("double") * sale_count) / F.sum(sale_count)
    return (
        cdfs.filter(series != _HISTORY)
        .join(
            history_cdf.selectExpr(
                "revenue", "up_to AS past_up_to", "below AS past_below"
            ),
            "revenue",
        )
        .groupBy(series.cast("date").alias("run_date"))
        .agg(
            F.sum(sale_count).alias("valid_count"),
            mean_revenue.alias("mean_revenue"),
            expr(
                "max(greatest(abs(up_to - past_up_to), abs(below - past_below)))"
            ).alias("ks"),
        )
        .select(
            "run_date",
            "valid_count",
            "mean_revenue",
            history_cdf.filter(sale_count > 0)
            .agg(mean_revenue)
            .scalar()
            .alias("history_mean_revenue"),
            col("ks").alias("ks_distance"),
        )
    )
