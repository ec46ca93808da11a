"""End-to-end tests that chain CLI commands in typical operator workflows."""

from __future__ import annotations

import json

import pytest

from tallyhouse.cli import main
from tests.compare import run_sql


@pytest.fixture
def run(spark, capsys, tmp_path, odd_shop):
    """Return a CLI runner that expands {out} to a temp directory and {shop} to the input path."""

    def run_command(command: str, status: int = 0) -> dict:
        assert (
            main([arg.format(out=tmp_path, shop=odd_shop) for arg in command.split()])
            == status
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_from_synthetic_sales_to_reports(run):
    assert run("status {out}/outputs", status=1)["etl_status"] == "no_data"
    run("generate {out}/raw --rows 1000 --days 5 --run-time 2024-02-01T00:00Z --seed 1")
    assert run("count {out}/raw")["record_count"] == 1000

    result = run(
        "etl {out}/raw {out}/outputs --publish-to {out}/bucket --run-date 2024-02-01"
    )
    assert (result["metrics_count"], result["reduction_pct"]) == (5, 99.5)
    assert [publication["published"] for publication in result["publications"]] == [
        True,
        True,
    ]
    assert run("status {out}/outputs")["etl_status"] == "completed"

    daily_rows = run("daily-report {out}/outputs --days 2 --min-revenue 0")["data"]
    assert [row["date"] for row in daily_rows] == ["2024-02-01", "2024-01-31"]
    assert run("product-report {out}/outputs --top-n 3")["records_returned"] == 3
    audits = run("audit {out}/raw {out}/absent", status=1)["audits"]
    assert [audit["record_count"] for audit in audits] == [1000, None]


def test_daily_run_accepts_batch_or_synthetic_input(run, odd_shop):
    assert run("daily-run {out} 2024-02-04 --synthetic 500")["valid_count"] == 500
    report = run(
        "daily-run {out} 2024-02-05 --batches {shop}/transaction_batches.parquet"
    )
    batch = run_sql(
        "SELECT * FROM transaction_batches WHERE run_date = '2024-02-05'", odd_shop
    )
    assert (report["original_count"], report["valid_count"]) == (batch.num_rows, 0)


def test_daily_run_reports_each_publish_failure(run):
    report = run(
        "daily-run {out} 2024-02-04 --synthetic 5 --publish-to no-such-scheme://bucket"
    )
    outcomes = [
        (p["dataset"], p["published"], bool(p["error"])) for p in report["publications"]
    ]
    assert outcomes == [("daily_metrics", False, True), ("sample_data", False, True)]


def test_maintenance_commands(run):
    run("generate {out}/raw --rows 50 --days 2 --run-time 2024-02-01T00:00Z")
    run("load {out}/days --history {out}/raw")
    assert run("compact {out}/days")["files_after"] == 2
    assert (
        run("refresh {out}/days {out}/metrics --days 2024-02-01")["recomputed_dates"]
        == 1
    )
    erase_result = run("erase {out}/days {out}/outputs {out}/bucket {out}/raw")
    assert erase_result["changed_rows"]["transactions"] == 50
    initial_snapshot_command = (
        "as-of {out}/raw {shop}/transaction_batches.parquet {out}/then 2024-02-01"
    )
    assert run(initial_snapshot_command)["record_count"] == 50


def test_incremental_commands(run):
    run("generate {out}/raw --rows 50 --days 2 --run-time 2024-02-01T00:00Z")
    changes_path = "{shop}/transaction_batches.parquet"
    assert run("load {out}/days --history {out}/raw")["loads"] == ["history"]
    merge_result = run(
        f"merge {{out}}/store {changes_path} {{out}}/aside --history {{out}}/raw --compact"
    )
    assert merge_result["merged_runs"] == ["2024-02-02", "2024-02-03", "2024-02-05"]
    assert run("refresh {out}/raw {out}/metrics")["audit"]["record_count"] == 2
    assert (
        run("refresh {out}/raw {out}/metrics --days 2024-02-01")["audit"][
            "record_count"
        ]
        == 2
    )
    latest_run_args = f"--changes {changes_path} --after-run 2024-02-03"
    assert (
        run(f"refresh {{out}}/raw {{out}}/metrics {latest_run_args}")[
            "recomputed_dates"
        ]
        == 0
    )
    outcome_counts = run(
        "ingest {shop}/transaction_feed.parquet {out}/fed {out}/quarantine"
    )
    assert sum(outcome_counts.values()) == 60


def test_streaming_and_query_commands(run):
    history_path = "{shop}/raw_transactions.parquet"
    changes_path = "{shop}/transaction_batches.parquet"
    with pytest.raises(FileNotFoundError):
        run("export top-products {out}/top {out}/result")
    run(f"stream top-products {history_path} {{out}}/top")
    assert run("export top-products {out}/top {out}/result")["record_count"] == 10
    run(f"stream-corrections {history_path} {changes_path} {{out}}/totals")
    assert run("export corrections {out}/totals {out}/result")["record_count"] > 0
    assert run("query top_products {shop} {out}/result")["record_count"] == 10
