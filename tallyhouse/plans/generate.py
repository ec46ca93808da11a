"""Job that seeds a demo run by overwriting the raw table with synthetic sales."""

from __future__ import annotations

import datetime as dt
import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.rollups import estimate_size
from tallyhouse.sources.generator import DEFAULT_ROWS, generate_synthetic_transactions
from tallyhouse.sources.parquet import store_table

log = logging.getLogger(__name__)


class GeneratedTable(NamedTuple):
    """The stored table, with its row count and estimated uncompressed size."""

    table: DataFrame
    record_count: int
    approx_size_mb: float


def generate_table(
    spark: SparkSession,
    path: str,
    rows: int = DEFAULT_ROWS,
    run_time: dt.datetime | None = None,
    **options: Any,
) -> GeneratedTable:
    """Overwrite ``path`` with synthetic sales.

    ``options`` are passed to ``generate_synthetic_transactions``.
    """
    df = store_table(
        generate_synthetic_transactions(spark, rows, run_time=run_time, **options), path
    )
    record_count, approx_size_mb = estimate_size(df).first()
    log.info(
        "wrote %d sales, an estimated %.2f MiB uncompressed",
        record_count,
        approx_size_mb,
    )
    return GeneratedTable(df, record_count, approx_size_mb)
