"""Live daily metrics, hourly revenue and product ranking over a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, substring, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.functions.amounts import is_valid_sale, profit
from tallyhouse.functions.days import day_folder
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.reports import (
    DEFAULT_TOP_N,
    rank_by_revenue,
    get_top_by_revenue,
)
from tallyhouse.operators.rollups import product_metrics
from tallyhouse.operators.summaries import (
    combine_summaries,
    summarize,
    compute_summary_metrics,
)
from tallyhouse.schemas import DAILY_METRICS, PRODUCT_METRICS
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runtime import start

_HOURLY_REVENUE_SCHEMA = (
    "hour_start timestamp, valid_count bigint, rejected_count bigint, "
    "total_revenue double, total_profit double"
)
_RANKING_SCHEMA = StructType(
    [StructField("revenue_rank", IntegerType()), *PRODUCT_METRICS.fields]
)
_MONTH_LENGTH = len("yyyy-MM")


def start_daily_metrics(
    transactions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Keep one current row of daily metrics per date, with exact distinct counts.

    A stream cannot count distinct values, and a set per date would pile a whole day's customers
    into one state row. Instead each batch is reduced to summaries, whose bitmaps hold 64 ids a
    row, and those are added to the stored summaries of the days that it touches. The batch's
    number is committed with them, so a replayed batch is not added twice.
    """
    spark = transactions.sparkSession
    sales = enrich(transactions)
    metrics_table = _open_daily_metrics_table(spark, root)
    summary_table = VersionedTable(
        spark, files.join(root, "summaries"), summarize(sales, ["date"]).schema
    )
    day_partition = day_folder("date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > summary_table.properties.get("batch", -1):
            batch_summaries = materialize(summarize(batch_df, ["date"]))
            affected_days_df = (
                batch_summaries.select("date")
                .distinct()
                .select(day_partition)
                .distinct()
            )
            days = [row[0] for row in affected_days_df.collect()]
            merged_summaries = combine_summaries(
                summary_table.read(days).unionByName(batch_summaries)
            )
            summary_table.replace_parts(
                days, merged_summaries, day_partition, batch=batch_id, days=days
            )
        days = summary_table.properties["days"]
        months = {day[:_MONTH_LENGTH] for day in days}
        unchanged_df = metrics_table.read(months).filter(~day_partition.isin(days))
        metrics_df = unchanged_df.unionByName(
            compute_summary_metrics(summary_table.read(days), ["date"])
        )
        metrics_table.replace_parts(
            months, metrics_df, substring(day_partition, 1, _MONTH_LENGTH)
        )

    return start(spark, sales.writeStream.foreachBatch(process_batch), root, every)


def read_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics of everything streamed so far."""
    return _open_daily_metrics_table(spark, root).read()


def start_hourly_revenue(
    transactions: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream of revenue, profit and valid and rejected row counts per UTC hour of sale."""
    is_valid = is_valid_sale()
    hourly_df = (
        transactions.groupBy(window("timestamp", "1 hour"))
        .agg(
            count_if(is_valid).alias("valid_count"),
            (count("*") - count_if(is_valid)).alias("rejected_count"),
            F.sum(when(is_valid, col("revenue"))).alias("total_revenue"),
            F.sum(when(is_valid, profit())).alias("total_profit"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return _start_overwrite_stream(
        hourly_df, _open_hourly_revenue_table(hourly_df.sparkSession, root), root, every
    )


def read_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Read the hourly metrics for all transactions processed so far, including partial hours."""
    return _open_hourly_revenue_table(spark, root).read()


def start_top_products(
    transactions: DataFrame,
    root: str,
    every: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> StreamingQuery:
    """Start a stream that maintains the ranking of the ``top_n`` products by revenue.

    Revenue totals never decrease, so a product cannot enter the top N without new sales. Each batch
    therefore ranks only the previous top N and the top N updated products, not the whole state.
    """
    table = _open_ranking_table(transactions.sparkSession, root)
    if top_n < 1 or top_n > table.properties.get("top_n", top_n):
        raise ValueError(
            "top_n must be positive and cannot be raised for an existing ranking"
        )

    def update_ranking(batch_df: DataFrame, _batch_id: int) -> None:
        is_update = col("revenue_rank").isNull()
        candidates = (
            table.read()
            .unionByName(get_top_by_revenue(batch_df, top_n), allowMissingColumns=True)
            .groupBy("product_id")
            .agg(
                *(
                    max_by(name, is_update).alias(name)
                    for name in PRODUCT_METRICS.names[1:]
                )
            )
        )
        table.replace_all(rank_by_revenue(candidates, top_n), top_n=top_n)

    writer = product_metrics(enrich(transactions)).writeStream.outputMode("update")
    return start(
        transactions.sparkSession, writer.foreachBatch(update_ranking), root, every
    )


def read_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Read the current product ranking, highest revenue first."""
    return _open_ranking_table(spark, root).read().orderBy("revenue_rank")


def _start_overwrite_stream(
    aggregated_df: DataFrame, table: VersionedTable, root: str, every: str | None
) -> StreamingQuery:
    """Overwrite ``table`` with the complete daily or hourly aggregate after every batch."""
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _batch_id: table.replace_all(batch_df.hint("rebalance"))
    )
    return start(aggregated_df.sparkSession, writer, root, every)


def _open_daily_metrics_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, files.join(root, "daily_metrics"), DAILY_METRICS)


def _open_hourly_revenue_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark, files.join(root, "hourly_revenue"), _HOURLY_REVENUE_SCHEMA
    )


def _open_ranking_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, files.join(root, "top_products"), _RANKING_SCHEMA)
