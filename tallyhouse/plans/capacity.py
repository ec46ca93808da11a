"""Capacity planning benchmarks: raw table scan time and storage footprint."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.rollups import daily_metrics, count_valid_sales
from tallyhouse.plans.etl import METRICS_DATASET
from tallyhouse.sources import files
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import write_table
from tallyhouse.sources.scratch import materialize, passing_folder

log = logging.getLogger(__name__)

_RAW_DATASET = "raw_transactions"
_UNCOMPRESSED = "uncompressed"


class TimedCount(NamedTuple):
    """A record count and the time taken to compute it."""

    record_count: int
    elapsed_seconds: float


def time_valid_sale_count(transactions: DataFrame) -> TimedCount:
    """Count the valid sales in the whole table and measure the elapsed time."""
    start_time = time.perf_counter()
    record_count = count_valid_sales(transactions).first().record_count
    result = TimedCount(record_count, time.perf_counter() - start_time)
    log.info("counted %d valid sales in %.2f s", *result)
    return result


def measure_storage(
    transactions: DataFrame, codecs: Sequence[str] = ("snappy", "zstd")
) -> DataFrame:
    """Measure the Parquet size of the raw table and daily rollup, with and without compression.

    Returns one row per dataset and codec, with the percentage of bytes saved by compression alone,
    by aggregation alone, and by both relative to the uncompressed raw table. Each temporary copy is
    released before the next is written, so scratch space only needs to fit the uncompressed one.
    """
    spark = transactions.sparkSession
    datasets = {
        _RAW_DATASET: transactions,
        METRICS_DATASET: materialize(daily_metrics(enrich(transactions))),
    }
    record_counts = {dataset: df.count() for dataset, df in datasets.items()}

    def measure_size(dataset: str, codec: str) -> tuple[str, str, int, int]:
        with passing_folder(spark, "storage-trial") as path:
            write_table(datasets[dataset], path, codec)
            return (
                dataset,
                codec,
                record_counts[dataset],
                files.get_size_in_bytes(spark, path),
            )

    rows = [
        measure_size(dataset, codec)
        for dataset in datasets
        for codec in (_UNCOMPRESSED, *codecs)
    ]

    def compute_saving_pct(is_baseline: Column, *partition_cols: str) -> Column:
        baseline_bytes = F.max(when(is_baseline, col("stored_bytes"))).over(
            Window.partitionBy(*partition_cols)
        )
        return 100 * (1 - col("stored_bytes") / baseline_bytes)

    is_raw = col("dataset") == _RAW_DATASET
    is_uncompressed = col("compression") == _UNCOMPRESSED
    schema = (
        "dataset string, compression string, record_count bigint, stored_bytes bigint"
    )
    return create_literal_df(spark, rows, schema).withColumns(
        {
            "bytes_per_record": try_divide("stored_bytes", "record_count"),
            "compression_saving_pct": compute_saving_pct(is_uncompressed, "dataset"),
            "aggregation_saving_pct": compute_saving_pct(is_raw, "compression"),
            "total_saving_pct": compute_saving_pct(is_raw & is_uncompressed),
        }
    )
