"""The main job: from raw transactions to stored and published daily metrics and an extract."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.rollups import daily_metrics
from tallyhouse.operators.sampling import take_rows, take_ordered_rows
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallyhouse.sources import files
from tallyhouse.sources.parquet import RowCounter, read_table, store_table, write_table
from tallyhouse.sources.snapshots import PublishResult, publish_output

log = logging.getLogger(__name__)

# The names of the job's two outputs.
METRICS_DATASET = "daily_metrics"
EXTRACT_DATASET = "sample_data"


class EtlResult(NamedTuple):
    """The result of a completed run. The elapsed time covers the read and both writes."""

    run_date: dt.date
    elapsed_seconds: float
    original_count: int
    metrics_count: int
    reduction_pct: float | None
    publications: list[PublishResult]


def get_output_paths(output_root: str) -> dict[str, str]:
    """Return the path of each output, keyed by dataset name."""
    return {
        dataset: files.join(output_root, dataset)
        for dataset in (METRICS_DATASET, EXTRACT_DATASET)
    }


def write_daily_metrics(sales: DataFrame, path: str) -> DataFrame:
    """Replace the stored daily metrics by those of ``sales``, and return them as stored.

    With adaptive execution, Spark clears the folder only once the scan is done. The previous
    metrics stay in service until then, and afterwards if the scan fails.
    """
    return store_table(daily_metrics(sales), path)


def write_extract(sales: DataFrame, path: str, repeatable: bool = False) -> DataFrame:
    """Overwrite the extract with 100 rows of ``sales`` and return the stored table.

    By default the rows are arbitrary, which is very cheap. A ``repeatable`` extract is
    deterministic regardless of input order or partitioning, but requires a full scan.
    """
    extract = (
        take_ordered_rows(sales, TRANSACTION_COLUMNS)
        if repeatable
        else take_rows(sales)
    )
    return store_table(extract, path)


def run_etl(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    publish_root: str | None = None,
    run_date: dt.date | None = None,
    *,
    repeatable_extract: bool = False,
    on_progress: Callable[[str], None] | None = None,
) -> EtlResult:
    """Enrich the transactions at ``source_path``, then write and optionally publish both outputs.

    Every step overwrites its own directory, so an interrupted run is recovered by rerunning it with
    the same ``run_date`` (default: today in UTC). A failed publish is reported in the result; any
    other failure is logged and raised. ``on_progress`` is called with each completed step, such as
    ``stored daily_metrics``, and can cancel the run by raising.
    """
    run_date = run_date or dt.datetime.now(dt.UTC).date()
    output_paths = get_output_paths(output_root)
    completed_steps = ["started"]

    def report_progress(step: str) -> None:
        completed_steps.append(step)
        if on_progress:
            on_progress(step)

    start_time = time.perf_counter()
    try:
        transactions = read_table(spark, source_path, TRANSACTIONS)
        sales = enrich(transactions, run_date)
        metrics_counter = RowCounter(daily_metrics(sales))
        write_table(metrics_counter.rows, output_paths[METRICS_DATASET])
        report_progress(f"stored {METRICS_DATASET}")
        write_extract(sales, output_paths[EXTRACT_DATASET], repeatable_extract)
        report_progress(f"stored {EXTRACT_DATASET}")
        elapsed_seconds = time.perf_counter() - start_time
        original_count = transactions.count()

        publish_results = []
        for dataset, path in output_paths.items() if publish_root else ():
            publish_result = publish_output(
                spark, dataset, path, publish_root, run_date
            )
            publish_results.append(publish_result)
            report_progress(
                f"{'published' if publish_result.published else 'could not publish'} {dataset}"
            )
    except BaseException as error:
        log.error(
            "run %s failed after it %s: %s",
            run_date,
            completed_steps[-1],
            type(error).__name__,
        )
        raise

    reduction_pct = (
        100 * (1 - metrics_counter.count / original_count) if original_count else None
    )
    result = EtlResult(
        run_date,
        elapsed_seconds,
        original_count,
        metrics_counter.count,
        reduction_pct,
        publish_results,
    )
    log.info("run %s is complete: %s", run_date, result)
    return result
