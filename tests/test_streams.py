"""Test that streaming results match batch results despite incremental input and crashes."""

from __future__ import annotations

import datetime as dt
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators import feed
from tallyhouse.operators.sessions import sessionize_sales
from tallyhouse.plans.upsert import TransactionStore
from tallyhouse.queries import common, customers, reports, streams
from tallyhouse.schemas import CHANGE_BATCHES, TRANSACTIONS
from tallyhouse.sources.generator import generate_synthetic_transactions
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.tables import TABLE_SCHEMAS, load_table
from tallyhouse.streaming import corrections, intake, metrics, sessions
from tallyhouse.streaming.runtime import read_stream
from tests.compare import assert_same_rows, run_sql
from tests.faults import (
    crash_after_commit,
    crash_before_commit,
    delete_checkpoint_commits,
)
from tests.shop import (
    to_arrow_table,
    make_change_record,
    make_sale,
    table,
    parse_utc,
    values,
)

CRASH_SCENARIOS = (crash_before_commit, crash_after_commit)


def run_stream_with_crashes(
    spark, start, data_dir, table_name, work_dir: Path, crashes=CRASH_SCENARIOS
) -> str:
    """Stream a table's three files, restarting the job for each, and return the job directory.

    The first batch is replayed after its output is complete, and the second crashes while writing.
    Rows are randomly distributed across the files, so most arrive late and duplicates are far apart.
    """
    input_dir = work_dir / "inbox"
    job_dir = work_dir / "job"
    input_dir.mkdir()

    def run_job():
        start(
            read_stream(spark, str(input_dir), TABLE_SCHEMAS[table_name], 1),
            str(job_dir),
        ).awaitTermination()

    first_file, second_file, third_file = sorted(
        Path(data_dir, f"{table_name}.parquet").iterdir()
    )
    shutil.copy(first_file, input_dir)
    run_job()
    delete_checkpoint_commits(job_dir / "checkpoint")
    run_job()
    shutil.copy(second_file, input_dir)
    for inject_crash in crashes:
        with inject_crash(), pytest.raises(StreamingQueryException, match="Crash"):
            run_job()
    shutil.copy(third_file, input_dir)
    run_job()
    return str(job_dir)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (
            metrics.start_daily_metrics,
            metrics.read_daily_metrics,
            common.DAILY_METRICS_SQL,
        ),
        (
            metrics.start_hourly_revenue,
            metrics.read_hourly_revenue,
            streams.HOURLY_REVENUE_SQL,
        ),
        (
            metrics.start_top_products,
            metrics.read_top_products,
            reports.TOP_PRODUCTS_SQL,
        ),
        (sessions.start_sessions, sessions.read_sessions, customers.SESSIONS_SQL),
    ],
    ids=["daily metrics", "hourly revenue", "top products", "sessions"],
)
def test_transaction_streams_match_batch_results(
    spark, odd_shop, tmp_path, start, read, sql
):
    job_dir = run_stream_with_crashes(
        spark, start, odd_shop, "raw_transactions", tmp_path
    )
    assert_same_rows(read(spark, job_dir), run_sql(sql, odd_shop))


def test_enrichment_appends_each_change_exactly_once(spark, odd_shop, tmp_path):
    start = intake.start_enrichment
    job_dir = run_stream_with_crashes(
        spark, start, odd_shop, "transaction_batches", tmp_path, crashes=()
    )
    expected = run_sql(streams.ENRICHED_CHANGES_SQL, odd_shop)
    assert_same_rows(intake.read_enriched(spark, job_dir), expected)


def test_corrections_update_current_versions_and_totals(spark, odd_shop, tmp_path):
    history_df = load_table(spark, odd_shop, "raw_transactions")
    start = partial(
        corrections.start_corrected_totals, history_df, batches_per_compaction=2
    )
    job_dir = run_stream_with_crashes(
        spark, start, odd_shop, "transaction_batches", tmp_path
    )
    totals_df = corrections.read_corrected_totals(spark, job_dir)
    assert_same_rows(totals_df, run_sql(streams.CORRECTED_TOTALS_SQL, odd_shop))
    versions_df = corrections.open_transaction_store(spark, job_dir).read()
    assert_same_rows(versions_df, run_sql(common.CURRENT_VERSIONS_SQL, odd_shop))


def test_correction_recomputes_only_affected_id_ranges(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    for batch in range(3):
        voided_rows = [
            make_change_record(n, 2, n, revenue=0.0)
            for n in (1000 + batch, 100_000 * (batch + 1))
        ]
        pq.write_table(
            to_arrow_table(voided_rows, "transaction_batches"),
            input_dir / f"{batch}.parquet",
        )
    captured_dfs = []
    original_read = TransactionStore.read
    monkeypatch.setattr(
        TransactionStore,
        "read",
        lambda *args: captured_dfs.append(original_read(*args)) or captured_dfs[-1],
    )

    history_df = generate_synthetic_transactions(
        spark, 400_000, run_time=parse_utc("2024-01-01"), seed=1
    )
    changes_df = read_stream(spark, str(input_dir), CHANGE_BATCHES, 1)
    corrections.start_corrected_totals(
        history_df, changes_df, job_dir
    ).awaitTermination()

    totals_df = corrections.read_corrected_totals(spark, job_dir)
    assert values(totals_df, "transaction_count") == [(399_994,)]
    initial_count, *batch_counts = (df.count() for df in captured_dfs)
    assert (initial_count, len(batch_counts)) == (400_000, 3)
    assert max(batch_counts) <= 2 * corrections.IDS_PER_RANGE
    captured_dfs[-1].explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert scans and all(
        "LessThanOrEqual(transaction_id,4095)" in scan for scan in scans
    )


def test_daily_metrics_stream_uses_no_python_udfs(spark, odd_shop, tmp_path, capsys):
    sales_df = read_stream(spark, f"{odd_shop}/raw_transactions.parquet", TRANSACTIONS)
    query = metrics.start_daily_metrics(sales_df, str(tmp_path))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Python" not in plan and "Arrow" not in plan


def test_feed_messages_are_routed_and_counted_exactly_once(spark, odd_shop, tmp_path):
    start = intake.start_feed_validation
    job_dir = run_stream_with_crashes(
        spark, start, odd_shop, "transaction_feed", tmp_path
    )
    validated_df = feed.validate_messages(
        load_table(spark, odd_shop, "transaction_feed").distinct()
    )
    quarantined_df = read_table(spark, f"{job_dir}/quarantine").drop("batch")
    assert_same_rows(
        intake.read_accepted(spark, job_dir),
        feed.get_accepted_transactions(validated_df),
    )
    assert_same_rows(quarantined_df, feed.get_quarantined_messages(validated_df))
    assert_same_rows(
        intake.read_feed_outcomes(spark, job_dir),
        feed.count_hourly_outcomes(validated_df),
    )


def run_stream(spark, start, rows: list[dict], work_dir: Path) -> str:
    input_dir = work_dir / "inbox"
    job_dir = str(work_dir / "job")
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(rows), input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )
    start(read_stream(spark, str(input_dir), TRANSACTIONS), job_dir).awaitTermination()
    return job_dir


@pytest.mark.parametrize("batches_per_merge", [1, 2, 20])
def test_late_sale_merges_sessions_even_if_one_spans_weeks(
    spark, tmp_path, batches_per_merge
):
    def make_sale_at(minutes: int) -> dict:
        return make_sale(
            timestamp=parse_utc("2024-01-01") + dt.timedelta(minutes=minutes)
        )

    start = partial(sessions.start_sessions, batches_per_merge=batches_per_merge)
    initial_sales = [make_sale_at(0), make_sale_at(-200_000)] + [
        make_sale_at(minutes) for minutes in range(60, 30_060, 30)
    ]
    job_dir = run_stream(spark, start, initial_sales, tmp_path)
    before_df = sessions.read_sessions(spark, job_dir)
    assert sorted(values(before_df, "line_count")) == [(1,), (1,), (1000,)]

    late_sales = [make_sale_at(30), make_sale_at(200_000)]
    for row in late_sales:
        run_stream(spark, start, [row], tmp_path)
    after_df = sessions.read_sessions(spark, job_dir)
    assert sorted(values(after_df, "line_count")) == [(1,), (1,), (1002,)]
    assert_same_rows(
        after_df, sessionize_sales(table(spark, initial_sales + late_sales))
    )
    unchanged_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert len(unchanged_files) == (3 if batches_per_merge > 2 else 1)
    with pytest.raises(ValueError, match="built with a gap"):
        run_stream(spark, partial(start, gap=dt.timedelta(hours=1)), [], tmp_path)


def test_product_outside_top_n_can_reach_first_rank(spark, tmp_path):
    start = partial(metrics.start_top_products, top_n=2)
    run_stream(
        spark, start, [make_sale(n, n, revenue=10.0 * n) for n in (1, 2, 3)], tmp_path
    )
    job_dir = run_stream(spark, start, [make_sale(4, 1, revenue=20.0)], tmp_path)
    ranking_df = metrics.read_top_products(spark, job_dir)
    assert values(ranking_df, "product_id", "total_revenue") == [(1, 30), (3, 30)]
    with pytest.raises(ValueError, match="cannot be raised"):
        run_stream(spark, metrics.start_top_products, [], tmp_path)


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    run_stream(spark, metrics.start_hourly_revenue, [make_sale()], tmp_path)
    assert spark.conf.getAll == original_conf
