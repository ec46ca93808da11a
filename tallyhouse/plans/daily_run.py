"""Scheduler entry points for the daily pipeline and multi-day backfills."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tallyhouse.functions.amounts import is_valid_sale
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.ordering import get_top_n_per_group
from tallyhouse.operators.rollups import daily_metrics, compute_control_totals
from tallyhouse.operators.sampling import EXTRACT_ROWS
from tallyhouse.plans.audit import audit_datasets, summarize_readiness
from tallyhouse.plans.etl import (
    EXTRACT_DATASET,
    METRICS_DATASET,
    get_output_paths,
    run_etl,
)
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTIONS, conform_to_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.batches import filter_by_run_date, get_run_dates
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import (
    RowCounter,
    rebalanced,
    write_folders,
    write_table,
)
from tallyhouse.sources.snapshots import (
    PublishResult,
    get_dataset_path,
    publish_snapshot,
)

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """The state of the warehouse after a daily run, and the result of each publish."""

    run_date: dt.date
    original_count: int
    valid_count: int
    metrics_count: int | None
    sample_count: int | None
    reduction_pct: float | None
    etl_status: str
    publications: list[PublishResult]


_RUN_REPORT_SCHEMA = (
    "run_date date, original_count bigint, valid_count bigint, metrics_count bigint, "
    "sample_count bigint, reduction_pct double, etl_status string"
)


def run_day(
    batch: DataFrame, warehouse: str, publish_root: str | None, run_date: dt.date
) -> RunReport:
    """Overwrite the raw table with ``batch``, run the ETL, count valid sales and audit the outputs.

    Earlier runs are overwritten in ``warehouse``, but their published snapshots are retained. Every
    step overwrites its output, so the pipeline can be retried after a failure at any point.
    """
    spark = batch.sparkSession
    raw_path = files.join(warehouse, "transactions")
    valid_counter = RowCounter(conform_to_schema(batch, TRANSACTIONS), is_valid_sale())
    write_table(valid_counter.rows, raw_path)
    etl_result = run_etl(spark, raw_path, warehouse, publish_root, run_date)
    metrics_audit, extract_audit = audits = audit_datasets(
        spark, get_output_paths(warehouse)
    )
    log.info("run %s left %s", run_date, audits)
    return RunReport(
        run_date,
        etl_result.original_count,
        valid_counter.count,
        metrics_audit.record_count,
        extract_audit.record_count,
        etl_result.reduction_pct,
        summarize_readiness(audits).etl_status,
        etl_result.publications,
    )


def run_days(batches: DataFrame, warehouse: str, publish_root: str | None) -> DataFrame:
    """Run the pipeline for each ``run_date`` sequentially, using only that run's rows.

    Returns one row of report statistics per run. Publish results are only logged.
    """
    reports = [
        run_day(
            filter_by_run_date(batches, run_date), warehouse, publish_root, run_date
        )
        for run_date in get_run_dates(batches)
    ]
    report_rows = [report[:-1] for report in reports]
    return create_literal_df(batches.sparkSession, report_rows, _RUN_REPORT_SCHEMA)


def backfill_snapshots(batches: DataFrame, publish_root: str) -> list[dt.date]:
    """Publish both outputs for every ``run_date`` at once, and return those dates.

    Produces the same snapshots as separate runs, but reads the batches once per dataset instead
    of once per run. Snapshots for other run dates are left unchanged.
    """
    runs = (
        compute_control_totals(batches, "run_date")
        .select("run_date", "valid_count")
        .collect()
    )
    sales = enrich(batches.select(*TRANSACTION_COLUMNS, "run_date"), col("run_date"))
    sort_cols = [asc_nulls_last(name) for name in TRANSACTION_COLUMNS]
    extracts = get_top_n_per_group(
        sales, ["run_date"], sort_cols, EXTRACT_ROWS, "place"
    )
    outputs = {
        METRICS_DATASET: daily_metrics(sales, ["run_date", "date"]),
        EXTRACT_DATASET: extracts.drop("place"),
    }

    def publish_dataset(dataset: str, df: DataFrame) -> None:
        path = get_dataset_path(publish_root, dataset)
        write_folders(
            rebalanced(df, ["run_date"]), path, ["run_date"], keep_others=True
        )
        # Dynamic partition overwrite skips runs with no valid sales, so publish empty snapshots.
        for run_date in (run.run_date for run in runs if not run.valid_count):
            publish_snapshot(
                df.drop("run_date").limit(0), publish_root, dataset, run_date
            )

    run_concurrently(
        batches.sparkSession,
        [partial(publish_dataset, *item) for item in outputs.items()],
    )
    return sorted(run.run_date for run in runs)
