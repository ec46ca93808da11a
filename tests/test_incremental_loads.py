"""Tests for incremental refreshes, merges and appends: rewrite scope, crash recovery and idempotency."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.changes import (
    apply_changes,
    get_changed_days,
    find_restatements,
)
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.rollups import daily_metrics
from tallyhouse.plans import refresh
from tallyhouse.plans.upsert import TransactionStore, merge_runs
from tallyhouse.schemas import DAILY_METRICS, TRANSACTION_COLUMNS
from tallyhouse.sources import day_folders, versioned
from tallyhouse.sources.parquet import read_table, store_table
from tallyhouse.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.faults import Crash, crash_before_commit
from tests.shop import (
    EDGE_CASE_SALES,
    EDGE_CASE_DATES,
    batches,
    make_change_record,
    make_sale,
    table,
    values,
)

CHANGES = [
    make_change_record(2, 2, 10, revenue=0.0, at="2024-01-05"),
    make_change_record(5, 2, 7, revenue=30.0, at="2024-01-09"),
    make_change_record(3, 3, 7, revenue=99.0, at="2024-01-08"),
    make_change_record(6, 3, 11, date=""),
    make_change_record(7, 4, None, at="2024-01-01"),
    make_change_record(7, 4, None, at="2024-01-01"),
]


def list_parquet_files(directory: Path) -> set[str]:
    return {str(file.relative_to(directory)) for file in directory.rglob("*.parquet")}


def collect_sorted_dates(dates_df) -> list[str | None]:
    return [date for (date,) in values(dates_df.orderBy("date"))]


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    history_df = table(spark, EDGE_CASE_SALES)
    changes_df = batches(spark, CHANGES)
    refresh.store_metrics_by_day(history_df, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    for _ in range(2):
        dates_df, audit = refresh.refresh_changed_days(
            history_df, changes_df, str(tmp_path)
        )
        assert collect_sorted_dates(dates_df) == [
            None,
            "",
            "2024-01-03",
            "2024-01-05",
            "2024-01-09",
        ]
        assert (audit.record_count, audit.column_names[:7]) == (5, DAILY_METRICS.names)
        assert_same_rows(
            read_table(spark, str(tmp_path), DAILY_METRICS),
            daily_metrics(enrich(apply_changes(history_df, changes_df))),
        )
    unchanged_partitions = {
        Path(file).parent.name for file in files_before & list_parquet_files(tmp_path)
    }
    assert unchanged_partitions == {"day_folder=2024-01-01", "day_folder=2024-01-04"}


@pytest.mark.parametrize("listed_dates", [1, 100])
def test_refresh_preserves_files_for_unchanged_malformed_dates(
    spark, tmp_path, monkeypatch, listed_dates
):
    monkeypatch.setattr("tallyhouse.operators.changes.LISTED_DATES", listed_dates)
    history_df = table(
        spark,
        [
            make_sale(transaction_id, date=date)
            for transaction_id, date in enumerate(EDGE_CASE_DATES)
        ],
    )
    changes_df = batches(spark, [make_change_record(1, 2, 0, revenue=5.0, date="../x")])
    refresh.store_metrics_by_day(history_df, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    refresh.refresh_changed_days(history_df, changes_df, str(tmp_path))
    assert (len(files_before), len(files_before - list_parquet_files(tmp_path))) == (
        len(EDGE_CASE_DATES),
        2,
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), DAILY_METRICS),
        daily_metrics(enrich(apply_changes(history_df, changes_df))),
    )


def test_changed_dates_filter_is_pushed_down_with_null_date(spark, tmp_path, capsys):
    history_df = store_table(table(spark, EDGE_CASE_SALES), str(tmp_path))
    get_changed_days(history_df, batches(spark, CHANGES))[1].explain("formatted")
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "Or(In(date, [" in pushed_filters and "IsNull(date))" in pushed_filters


def test_incremental_refresh_handles_sale_whose_date_changes_twice(spark, tmp_path):
    history_df = table(spark, EDGE_CASE_SALES)
    applied_changes = []
    refresh.store_metrics_by_day(history_df, str(tmp_path))
    for run_changes, expected_days in (
        (
            [
                make_change_record(5, 2, 7, at="2024-01-09"),
                make_change_record(6, 2, 50, at="2024-01-01"),
            ],
            [1, 3, 9],
        ),
        ([make_change_record(8, 3, 7, at="2024-01-04")], [4, 9]),
        (
            [
                make_change_record(2, 4, 7, at="2024-01-20"),
                make_change_record(6, 2, 50, at="2024-01-01"),
            ],
            [],
        ),
    ):
        applied_df = batches(spark, applied_changes)
        result = refresh.refresh_changed_days(
            history_df, batches(spark, run_changes), str(tmp_path), applied_df
        )
        applied_changes += run_changes
        assert collect_sorted_dates(result.dates) == [
            f"2024-01-{day:02d}" for day in expected_days
        ]
        assert_same_rows(
            read_table(spark, str(tmp_path), DAILY_METRICS),
            daily_metrics(
                enrich(apply_changes(history_df, batches(spark, applied_changes)))
            ),
        )


def test_refresh_days_reads_and_rewrites_only_requested_partitions(spark, tmp_path):
    metrics_path = str(tmp_path / "metrics")
    transactions_path = str(tmp_path / "transactions")
    refresh.store_metrics_by_day(table(spark, EDGE_CASE_SALES), metrics_path)
    late_sales = [make_sale(20, at="2024-01-04"), make_sale(21, at="2024-01-05")]
    day_folders.append_load(
        table(spark, EDGE_CASE_SALES + late_sales), transactions_path, "all"
    )
    partitioned_df = day_folders.read_day_partitions(spark, transactions_path)

    # Corrupt another day's partition so the refresh fails if it reads those files.
    for file in Path(transactions_path).glob("day_folder=2024-01-05/*/*.parquet"):
        file.write_text("not Parquet")
    for days in (["2024-01-04", "2024-01-04", "2030-01-01"], []):
        refresh.refresh_days(partitioned_df, metrics_path, days)
    revenue_by_date = dict(
        values(read_table(spark, metrics_path), "date", "total_revenue")
    )
    assert (revenue_by_date["2024-01-04"], revenue_by_date["2024-01-05"]) == (26, 4)
    for invalid_date in ("../2024-01-04", "20240104"):
        with pytest.raises(ValueError):
            refresh.refresh_days(partitioned_df, metrics_path, [invalid_date])


def test_restatements_classify_added_removed_and_changed_days(spark):
    history_df = table(spark, EDGE_CASE_SALES)
    corrected_df = apply_changes(history_df, batches(spark, CHANGES))
    restatements_df = find_restatements(
        daily_metrics(enrich(history_df)), daily_metrics(enrich(corrected_df))
    )
    assert dict(values(restatements_df, "date", "change_kind")) == {
        "2024-01-03": "changed",
        "2024-01-05": "removed",
        "2024-01-09": "added",
        "": "added",
        None: "removed",
    }


def test_uncommitted_load_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path)
    history_df = table(spark, EDGE_CASE_SALES)
    runs_df = batches(spark, CHANGES)
    assert day_folders.read_day_partitions(spark, store_path).count() == 0
    assert day_folders.append_load(history_df, store_path, "history")
    files_before = list_parquet_files(tmp_path)

    with crash_before_commit(skip=1), pytest.raises(Crash):
        day_folders.append_runs(runs_df, store_path)
    assert day_folders.read_day_partitions(spark, store_path).count() == 11 + 2

    assert [
        run_date.day for run_date in day_folders.append_runs(runs_df, store_path)
    ] == [3, 4]
    assert day_folders.append_runs(runs_df, store_path) == []
    assert not day_folders.append_load(history_df, store_path, "history")
    assert files_before <= list_parquet_files(tmp_path)
    assert_same_rows(
        day_folders.read_day_partitions(spark, store_path).drop("day_folder"),
        history_df.union(runs_df.select(*TRANSACTION_COLUMNS)),
    )


def test_merge_keeps_latest_version_regardless_of_arrival_order_or_compaction(
    spark, tmp_path
):
    store = TransactionStore(spark, str(tmp_path))
    store.load(
        table(
            spark,
            [make_sale(transaction_id) for transaction_id in range(6)] * 2
            + [make_sale(None)],
        )
    )
    arrival_orders = list(itertools.permutations((1, 2, 3)))
    for run in range(3):
        changes = [
            make_change_record(10 * order[run] + n, 2, n)
            for n, order in enumerate(arrival_orders)
        ]
        store.merge(batches(spark, changes))
        if run == 0:
            store.compact()
    expected = [(None, None)] + [
        (transaction_id, 30 + transaction_id) for transaction_id in range(6)
    ]
    assert (
        values(store.read().orderBy("change_id"), "transaction_id", "change_id")
        == expected
    )
    store.compact()
    assert (
        values(store.read().orderBy("change_id"), "transaction_id", "change_id")
        == expected
    )


def test_interrupted_merge_recovers_without_data_loss_or_duplicates(spark, tmp_path):
    store_path = str(tmp_path / "store")
    quarantine_path = str(tmp_path / "set_aside")
    history_df = table(spark, EDGE_CASE_SALES)
    runs_df = batches(spark, CHANGES)
    TransactionStore(spark, store_path).load(history_df)

    with crash_before_commit(skip=1), pytest.raises(Crash):
        merge_runs(TransactionStore(spark, store_path), runs_df, quarantine_path)
    with crash_before_commit(), pytest.raises(Crash):
        TransactionStore(spark, store_path).compact()
    after_first_run_df = apply_changes(history_df, batches(spark, CHANGES[:2]))
    assert_same_rows(
        TransactionStore(spark, store_path).read().drop("change_id"), after_first_run_df
    )

    merge_runs(TransactionStore(spark, store_path), runs_df, quarantine_path)
    merged_df = TransactionStore(spark, store_path).read().drop("change_id")
    assert_same_rows(merged_df, apply_changes(history_df, runs_df))
    assert values(read_table(spark, quarantine_path), "change_id") == [(7,)]


def test_compaction_rewrites_only_changed_bucket(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    store.load(
        table(spark, [make_sale(transaction_id) for transaction_id in range(80)])
    )

    def list_bucket_dirs() -> set[Path]:
        return {Path(file).parent for file in store.read().inputFiles()}

    dirs_before = list_bucket_dirs()
    store.merge(batches(spark, [make_change_record(1, 2, 42)]))
    store.compact()
    assert (len(dirs_before), len(dirs_before - list_bucket_dirs())) == (8, 1)


def test_merge_requires_initial_load(spark, tmp_path):
    with pytest.raises(RuntimeError, match="not been loaded"):
        TransactionStore(spark, str(tmp_path)).merge(batches(spark, CHANGES))


def test_versioned_table_rejects_writes_that_would_lose_rows(spark, tmp_path):
    current_table, stale_table = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    partition_expr = col("id") % 2
    current_table.replace_parts([], spark.range(4), partition_expr)
    snapshot_df = current_table.read()

    with pytest.raises(ValueError, match="not being replaced"):
        current_table.replace_parts(["0"], spark.range(10, 12), partition_expr)
    with pytest.raises(FileExistsError):
        stale_table.replace_all(spark.range(1))
    current_table.replace_parts(
        ["0", "1"], current_table.read().filter("id = 2"), partition_expr
    )
    assert values(VersionedTable(spark, str(tmp_path), "id bigint").read()) == [(2,)]
    assert snapshot_df.count() == 4


def test_writer_expires_only_its_own_superseded_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "GRACE_PERIOD", dt.timedelta(0))
    VersionedTable(spark, str(tmp_path), "id bigint").replace_parts(
        [], spark.range(1), lit(0)
    )
    writer = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch in range(30):
        writer.replace_parts(
            [str(batch % 2)], spark.range(batch, batch + 1), col("id") % 2
        )
        assert len(list(tmp_path.glob("v*"))) <= 3
    reader = VersionedTable(spark, str(tmp_path), "id bigint")
    assert (reader.version, sorted(values(reader.read()))) == (31, [(28,), (29,)])
    assert reader.unused_folders() == [str(*tmp_path.glob("v1-*"))]
