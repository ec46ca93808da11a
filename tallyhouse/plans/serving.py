"""Serve individual report requests from the stored outputs, for a service or the CLI."""

from __future__ import annotations

import logging
import time
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reports import (
    DEFAULT_DAYS,
    DEFAULT_TOP_N,
    build_daily_report,
    build_product_report,
)
from tallyhouse.schemas import DAILY_METRICS, ENRICHED_SALES
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import read_if_exists

log = logging.getLogger(__name__)

# Larger reports are rejected; use ``operators.reports`` to get them as DataFrames.
MAX_RESPONSE_ROWS = 100_000


class ReportResult(NamedTuple):
    """A report as an ordered DataFrame and as a response payload.

    The response has the rows under ``data``, with ``records_returned`` and ``query_time_ms``.
    """

    rows: DataFrame
    response: dict[str, Any]


def serve_daily_report(
    spark: SparkSession,
    metrics_path: str,
    days: int = DEFAULT_DAYS,
    min_revenue: float | None = None,
) -> ReportResult:
    """The latest days of the stored daily metrics. Before the first run there are no rows."""
    start_time = time.perf_counter()
    metrics = read_if_exists(spark, metrics_path, DAILY_METRICS)
    return _build_report_result(
        build_daily_report(metrics, days, min_revenue), start_time
    )


def serve_product_report(
    spark: SparkSession, extract_path: str, top_n: int = DEFAULT_TOP_N
) -> ReportResult:
    """Return the top products in the stored extract. The report is empty before the first run."""
    start_time = time.perf_counter()
    extract = read_if_exists(spark, extract_path, ENRICHED_SALES)
    return _build_report_result(build_product_report(extract, top_n), start_time)


def _build_report_result(report_df: DataFrame, start_time: float) -> ReportResult:
    rows = report_df.take(MAX_RESPONSE_ROWS + 1)
    if len(rows) > MAX_RESPONSE_ROWS:
        raise ValueError(f"a response cannot hold more than {MAX_RESPONSE_ROWS} rows")
    data = [row.asDict() for row in rows]
    elapsed_ms = 1000 * (time.perf_counter() - start_time)
    log.info("answered with %d rows in %.0f ms", len(data), elapsed_ms)
    response = {
        "data": data,
        "records_returned": len(data),
        "query_time_ms": elapsed_ms,
    }
    return ReportResult(
        create_literal_df(report_df.sparkSession, rows, report_df.schema), response
    )
