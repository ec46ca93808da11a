"""Compaction and erasure, which rewrite stored rows in place, and reading earlier states."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tallyhouse.operators.changes import transactions_as_of
from tallyhouse.plans import erasure, etl
from tallyhouse.queries import loading
from tallyhouse.sources import day_folders
from tallyhouse.sources.generator import generate_synthetic_transactions
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import read_table, write_folders, write_table
from tests.compare import assert_same_rows, run_sql
from tests.faults import Crash, crash_before_commit
from tests.shop import (
    EDGE_CASE_SALES,
    RUN_DATE,
    batches,
    make_change_record,
    make_sale,
    table,
    values,
)

LATE_SALES = [
    make_sale(20, at="2024-01-01"),
    make_sale(20, at="2024-01-01"),
    make_sale(21, date=""),
]


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def crash_while_overwriting(module):
    """Stop at the worst moment, with the old files gone and the new ones not yet written."""

    def write_or_crash(rows, path, by, **options):
        if "/copy-" in path:
            return write_folders(rows, path, by, **options)
        write_folders(rows.limit(0), path, by, **options)
        raise Crash

    return mock.patch.object(module, "write_folders", write_or_crash)


@pytest.fixture
def store(spark, tmp_path) -> str:
    day_folders.append_load(
        table(spark, EDGE_CASE_SALES).coalesce(1), str(tmp_path), "history"
    )
    day_folders.append_load(table(spark, LATE_SALES).coalesce(1), str(tmp_path), "late")
    return str(tmp_path)


def read_stored_sales(spark, store: str):
    return day_folders.read_day_partitions(spark, store).drop("day_folder")


def test_compaction_merges_only_days_with_too_many_files(spark, store):
    before = list_parquet_files(Path(store))
    counts = values(
        day_folders.compact(spark, store), "day_folder", "files_before", "files_after"
    )
    assert sorted(row for row in counts if row[1] > 1) == [
        ("2024-01-01", 2, 1),
        ("unknown", 2, 1),
    ]
    after = list_parquet_files(Path(store))
    assert (len(before), len(after), len(before & after)) == (8, 6, 4)

    day_folders.compact(spark, store)
    assert not day_folders.append_load(table(spark, LATE_SALES), store, "late")
    assert list_parquet_files(Path(store)) == after
    assert_same_rows(
        read_stored_sales(spark, store), table(spark, EDGE_CASE_SALES + LATE_SALES)
    )


def test_a_stopped_compaction_loses_and_doubles_nothing(spark, store):
    for crash in (crash_before_commit(), crash_while_overwriting(day_folders)):
        with crash, pytest.raises(Crash):
            day_folders.compact(spark, store)
        assert_same_rows(
            read_stored_sales(spark, store), table(spark, EDGE_CASE_SALES + LATE_SALES)
        )
    day_folders.append_load(table(spark, LATE_SALES), store, "later")
    assert set(values(day_folders.compact(spark, store), "files_after")) == {(1,)}
    assert_same_rows(
        read_stored_sales(spark, store), table(spark, EDGE_CASE_SALES + 2 * LATE_SALES)
    )


def test_a_large_day_is_merged_into_files_near_the_target(spark, tmp_path):
    sales = generate_synthetic_transactions(spark, 30_000, seed=1)
    target = 150_000
    day_folders.append_load(sales.repartition(12), str(tmp_path), "history")
    _, before, size, after = day_folders.compact(spark, str(tmp_path), target).first()
    sizes = [file.stat().st_size for file in list_parquet_files(tmp_path)]
    assert before == 12 > after == len(sizes) == -(-size // target)
    assert max(sizes) <= 2 * target


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_compacted_folders_keep_their_totals(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    result = loading.compact_day_folders(spark, data_dir).toArrow()
    expected = run_sql(loading.DAY_PARTITION_TOTALS_SQL, data_dir).drop_columns(
        "valid_count"
    )
    assert_same_rows(result.select(expected.column_names), expected)
    assert set(result["files_after"].to_pylist()) <= {1}


@pytest.fixture
def warehouse(spark, tmp_path) -> list[str]:
    folders = [
        str(tmp_path / name) for name in ("transactions", "outputs", "published")
    ]
    write_table(table(spark, EDGE_CASE_SALES), folders[0])
    for run_date in (RUN_DATE, RUN_DATE + dt.timedelta(days=1)):
        etl.run_etl(spark, *folders, run_date)
    return folders


def run_erasure(spark, folders, *customer_ids):
    listed = create_literal_df(
        spark, [(number,) for number in customer_ids], "customer_id bigint"
    )
    return list(erasure.erase_customers(*folders, listed).values())


def read_stored_customer_ids(folder: Path) -> set[int | None]:
    rows = (
        row
        for file in list_parquet_files(folder)
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return {row.get("customer_id") for row in rows}


def expected_sales_after_erasure(*erased: int) -> list[dict]:
    return [
        r | {"customer_id": None} if r["customer_id"] in erased else r
        for r in EDGE_CASE_SALES
    ]


def test_erasure_leaves_no_file_with_a_listed_id(spark, warehouse, tmp_path):
    metrics = {
        file
        for file in list_parquet_files(tmp_path)
        if etl.METRICS_DATASET in file.parts
    }
    assert run_erasure(spark, warehouse, 10, 10, 12, 999, None) == [5, 2, 4]
    assert read_stored_customer_ids(tmp_path) == {None, 11, 13, 14}
    assert_same_rows(
        read_table(spark, warehouse[0]),
        table(spark, expected_sales_after_erasure(10, 12)),
    )

    after = list_parquet_files(tmp_path)
    assert (
        run_erasure(spark, warehouse, 10, 12)
        == run_erasure(spark, warehouse)
        == [0, 0, 0]
    )
    assert metrics < after == list_parquet_files(tmp_path)


@pytest.mark.parametrize(("session", "passes"), [("spark", 1), ("spread", 2)])
def test_erasure_counts_changed_rows_without_a_pass_of_its_own(
    request, tmp_path, session, passes
):
    """One pass writes the safety copy. Without a broadcast, another one finds the hot keys."""
    spark = request.getfixturevalue(session)
    store = str(tmp_path / "store")
    size = 200_000
    write_table(
        spark.range(0, size, 1, 10).selectExpr("id", "id % 100 AS customer_id"), store
    )
    ids_read = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def counted(customer_id):
        ids_read.add(1)
        return customer_id

    def read_and_count(spark, path):
        rows = read_table(spark, path)
        ids = counted.asNondeterministic()("customer_id")
        return rows.withColumn("customer_id", ids) if path == store else rows

    with mock.patch.object(erasure, "read_table", read_and_count):
        assert run_erasure(spark, [store, str(tmp_path / "no_outputs"), None], 7) == [
            size // 100,
            0,
        ]
    assert ids_read.value // size == passes


@pytest.mark.parametrize("session", ["spark", "spread"])
def test_erasure_finds_a_customer_in_the_last_rows_among_odd_ones(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    store, *_ = folders = [str(tmp_path / "store"), str(tmp_path / "no_outputs"), None]
    others = [make_sale(1, 1, None), make_sale(1, 1, -2, None, date="")] * 15_000
    write_table(
        table(spark, others + [make_sale(None, None, -1, at=None)] * 2).coalesce(1),
        store,
    )

    before = list_parquet_files(tmp_path)
    assert run_erasure(spark, folders, -3, 63, None) == [0, 0]
    assert list_parquet_files(tmp_path) == before
    assert run_erasure(spark, folders, -1, -1, None) == [2, 0]
    expected = others + [make_sale(None, None, None, at=None)] * 2
    assert_same_rows(read_table(spark, store), table(spark, expected))

    write_table(table(spark, []), store)
    assert run_erasure(spark, folders, -2) == [0, 0]


def test_a_stopped_erasure_is_finished_by_the_next(spark, warehouse, tmp_path):
    for crash in (crash_before_commit(), crash_while_overwriting(erasure)):
        with crash, pytest.raises(Crash):
            run_erasure(spark, warehouse, 10)
    assert run_erasure(spark, warehouse, 10) == [2, 2, 4]
    assert 10 not in read_stored_customer_ids(tmp_path)
    assert_same_rows(
        read_table(spark, warehouse[0]), table(spark, expected_sales_after_erasure(10))
    )
    assert (
        read_table(
            spark, f"{warehouse[2]}/processed-data/{etl.EXTRACT_DATASET}"
        ).count()
        == 16
    )


def test_erasure_from_day_folders_rewrites_only_the_days_of_the_customer(
    spark, tmp_path
):
    store = str(tmp_path / "store")
    day_folders.append_load(table(spark, EDGE_CASE_SALES), store, "history")
    before = list_parquet_files(tmp_path)
    assert run_erasure(spark, [store, str(tmp_path / "no_outputs"), None], 12) == [3, 0]
    rewritten = {file.parts[-3] for file in before - list_parquet_files(tmp_path)}
    assert rewritten == {"day_folder=2024-01-01", "day_folder=2024-01-02"}
    assert_same_rows(
        read_stored_sales(spark, store), table(spark, expected_sales_after_erasure(12))
    )


def test_a_stopped_compaction_does_not_bring_erased_ids_back(spark, store):
    with crash_while_overwriting(day_folders), pytest.raises(Crash):
        day_folders.compact(spark, store)
    run_erasure(spark, [store, f"{store}/no_outputs", None], 10)
    assert_same_rows(
        read_stored_sales(spark, store),
        table(spark, expected_sales_after_erasure(10) + LATE_SALES),
    )


@pytest.mark.parametrize(
    ("run_day", "expected"),
    [(1, [(1, None)] * 2), (2, [(1, 5)]), (4, [(1, 5), (2, 6)]), (5, [(1, 9), (2, 6)])],
)
def test_any_earlier_state_can_be_read_after_later_runs(spark, run_day, expected):
    changes = [
        make_change_record(5, 2, 1),
        make_change_record(4, 3, 1),
        make_change_record(6, 3, 2),
    ]
    changes += [make_change_record(7, 3, None), make_change_record(9, 5, 1)]
    history = table(spark, [make_sale(1)] * 2)
    run_date = dt.date(2024, 2, run_day)
    state = transactions_as_of(history, batches(spark, changes * 2), run_date)
    assert (
        values(state.orderBy("transaction_id"), "transaction_id", "change_id")
        == expected
    )
