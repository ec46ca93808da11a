"""Tests for the ETL job and its downstream readers: reruns, failures and corrupt storage."""

from __future__ import annotations

import datetime as dt
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tallyhouse.plans import audit, capacity, daily_run, etl, intake, serving
from tallyhouse.queries.etl import (
    enrich_transactions,
    etl_sample_extract,
    measured_storage_savings,
    output_readiness,
)
from tallyhouse.schemas import (
    DAILY_METRICS,
    ENRICHED_SALES,
    TRANSACTIONS,
    MissingColumnsError,
)
from tallyhouse.sources import files, snapshots
from tallyhouse.sources.parquet import (
    STORAGE_ERRORS,
    read_or_empty,
    read_table,
    write_table,
)
from tests.compare import assert_same_rows
from tests.shop import (
    EDGE_CASE_SALES,
    RUN_DATE,
    to_arrow_table,
    batches,
    make_change_record,
    make_sale,
    table,
    values,
)


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def folders(tmp_path):
    """Write the edge-case sales and return the source, output and publish paths."""
    pq.write_table(to_arrow_table(EDGE_CASE_SALES), tmp_path / "raw.parquet")
    return [str(tmp_path / name) for name in ("raw.parquet", "outputs", "published")]


@pytest.fixture
def broken(tmp_path):
    """Return paths that simulate missing, empty, non-Parquet and corrupt datasets."""
    for name in ("empty_folder", "text", "bad_page"):
        (tmp_path / name).mkdir()
    (tmp_path / "text" / "part-0.parquet").write_text("not Parquet at all")
    corrupt_file = tmp_path / "bad_page" / "part-0.parquet"
    pq.write_table(to_arrow_table(EDGE_CASE_SALES), corrupt_file)
    content = corrupt_file.read_bytes()
    corrupt_file.write_bytes(content[:4] + b"\xff" * 40 + content[44:])
    return {
        name: str(tmp_path / name)
        for name in ("missing", "empty_folder", "text", "bad_page")
    }


def test_rerun_is_idempotent(spark, folders):
    _, output_dir, publish_dir = folders
    etl.run_etl(spark, *folders, RUN_DATE)
    result = etl.run_etl(spark, *folders, RUN_DATE)

    assert (result.original_count, result.metrics_count) == (11, 5)
    assert result.elapsed_seconds > 0
    for publication, expected_count in zip(result.publications, (5, 8), strict=True):
        output_path = etl.get_output_paths(output_dir)[publication.dataset]
        expected_path = (
            f"{publish_dir}/processed-data/{publication.dataset}/run_date=2024-02-01"
        )
        assert publication.path == expected_path
        assert read_table(spark, output_path).count() == expected_count
        assert_same_rows(
            read_table(spark, publication.path), read_table(spark, output_path)
        )
        for file in Path(output_path).glob("*.parquet"):
            assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_interrupted_run_raises_and_completes_on_retry(spark, folders, caplog):
    _, output_dir, publish_dir = folders
    statuses = []
    for last_step in ("stored daily_metrics", "published daily_metrics"):

        def inject_failure(step, last_step=last_step):
            if step == last_step:
                raise SimulatedFailure

        with pytest.raises(SimulatedFailure), caplog.at_level(logging.ERROR):
            etl.run_etl(spark, *folders, RUN_DATE, on_progress=inject_failure)
        assert f"failed after it {last_step}" in caplog.text
        statuses.append(audit.check_output_status(spark, output_dir))
        assert snapshots.read_snapshots(
            spark, publish_dir, etl.EXTRACT_DATASET, ENRICHED_SALES
        ).isEmpty()

    etl.run_etl(spark, *folders, RUN_DATE)
    assert statuses == [("no_data", True, False), ("completed", True, True)]
    assert (
        snapshots.read_snapshots(
            spark, publish_dir, etl.METRICS_DATASET, DAILY_METRICS
        ).count()
        == 5
    )
    assert (
        snapshots.read_snapshots(
            spark, publish_dir, etl.EXTRACT_DATASET, ENRICHED_SALES
        ).count()
        == 8
    )


@pytest.mark.parametrize("destination", ["{source}", "no-such-scheme://somewhere"])
def test_publish_failure_is_reported_and_preserves_source_and_outputs(
    spark, folders, destination
):
    source_path, output_dir, _ = folders
    result = etl.run_etl(
        spark, source_path, output_dir, destination.format(source=source_path), RUN_DATE
    )
    assert [(p.published, bool(p.error)) for p in result.publications] == [
        (False, True)
    ] * 2
    assert audit.check_output_status(spark, output_dir).etl_status == "completed"
    assert read_table(spark, source_path).count() == 11


def test_publish_failure_does_not_block_other_outputs(spark, folders, broken):
    source_path, _, publish_dir = folders
    output_paths = {"lost": broken["missing"], "good": source_path}
    failed, succeeded = snapshots.publish_outputs(
        spark, output_paths, publish_dir, RUN_DATE
    )
    assert (failed.published, succeeded.published) == (False, True)
    assert "PATH_NOT_FOUND" in failed.error
    assert read_table(spark, succeeded.path).count() == 11


def test_failed_republish_preserves_previous_snapshot(spark, tmp_path):
    path = snapshots.publish_snapshot(
        spark.range(190), str(tmp_path), "numbers", RUN_DATE
    )
    failing_df = spark.range(0, 900, numPartitions=3).selectExpr(
        "id DIV (id - 899) AS id"
    )
    with pytest.raises(STORAGE_ERRORS):
        snapshots.publish_snapshot(failing_df, str(tmp_path), "numbers", RUN_DATE)
    assert_same_rows(read_table(spark, path), spark.range(190))


def test_missing_source_or_column_fails_before_writing(spark, folders):
    source_path, output_dir, _ = folders
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        etl.run_etl(spark, source_path + ".absent", output_dir)
    pq.write_table(to_arrow_table(EDGE_CASE_SALES).drop_columns("cost"), source_path)
    with pytest.raises(MissingColumnsError, match="cost"):
        etl.run_etl(spark, source_path, output_dir)
    assert audit.check_output_status(spark, output_dir) == ("no_data", False, False)


def test_corrupt_source_preserves_previous_outputs(spark, folders, broken):
    source_path, output_dir, _ = folders
    etl.run_etl(spark, source_path, output_dir)
    with pytest.raises(Py4JJavaError):
        etl.run_etl(spark, broken["bad_page"], output_dir)
    audits = audit.audit_datasets(spark, etl.get_output_paths(output_dir))
    assert [dataset.record_count for dataset in audits] == [5, 8]


def test_empty_input_writes_empty_outputs_with_full_schema(spark, folders):
    source_path, output_dir, _ = folders
    pq.write_table(to_arrow_table([]), source_path)
    result = etl.run_etl(spark, *folders)
    assert (result.original_count, result.metrics_count, result.reduction_pct) == (
        0,
        0,
        None,
    )
    audits = audit.audit_datasets(spark, etl.get_output_paths(output_dir))
    assert [(a.record_count, a.column_names) for a in audits] == [
        (0, DAILY_METRICS.names),
        (0, ENRICHED_SALES.names),
    ]
    assert audit.summarize_readiness(audits).etl_status == "completed"


def test_reports_are_served_from_stored_outputs(spark, folders):
    source_path, output_dir, _ = folders
    etl.run_etl(spark, source_path, output_dir, repeatable_extract=True)
    paths = etl.get_output_paths(output_dir)
    daily_report = serving.serve_daily_report(
        spark, paths[etl.METRICS_DATASET], 2, min_revenue=10
    ).response
    product_report = serving.serve_product_report(
        spark, paths[etl.EXTRACT_DATASET], 3
    ).response
    assert [row["date"] for row in daily_report["data"]] == ["2024-01-04", "2024-01-03"]
    assert daily_report["records_returned"] == 2
    assert [row["product_id"] for row in product_report["data"]] == [1, 2, 4]


def test_reports_are_empty_for_missing_data_and_raise_on_invalid_data(
    spark, broken, folders
):
    for state in ("missing", "empty_folder"):
        report = serving.serve_daily_report(spark, broken[state])
        assert (report.rows.columns, report.response["data"]) == (
            DAILY_METRICS.names,
            [],
        )
        assert serving.serve_product_report(spark, broken[state]).response["data"] == []
    with pytest.raises(Py4JJavaError):
        serving.serve_daily_report(spark, broken["text"])
    with pytest.raises(MissingColumnsError):
        serving.serve_product_report(spark, folders[0])


def test_read_or_empty_returns_typed_empty_dataframe_and_error_on_failure(
    spark, broken, folders
):
    for path in broken.values():
        df, error = read_or_empty(spark, path, TRANSACTIONS)
        assert (df.schema, df.count(), bool(error)) == (TRANSACTIONS, 0, True)
    df, error = read_or_empty(spark, folders[0], TRANSACTIONS)
    assert (df.count(), error) == (11, None)


def test_audit_continues_after_unreadable_dataset(spark, broken, folders):
    audits = audit.audit_datasets(spark, broken | {"good": folders[0]})
    assert [
        (*row[:5], bool(row.error))
        for row in audit.build_audit_table(spark, audits).collect()
    ] == [
        ("missing", False, False, None, None, False),
        ("empty_folder", True, False, None, None, True),
        ("text", True, False, None, None, True),
        ("bad_page", True, False, None, None, True),
        ("good", True, True, 11, ",".join(TRANSACTIONS.names), False),
    ]


def test_daily_run_overwrites_outputs_and_retains_previous_snapshots(spark, folders):
    _, warehouse_dir, publish_dir = folders
    next_day = RUN_DATE + dt.timedelta(days=1)
    daily_run.run_day(
        table(spark, EDGE_CASE_SALES), warehouse_dir, publish_dir, RUN_DATE
    )
    for _ in range(2):
        report = daily_run.run_day(
            table(spark, [make_sale()] * 200), warehouse_dir, publish_dir, next_day
        )
        *run_stats, publications = report
        assert run_stats == [next_day, 200, 200, 1, 100, 99.5, "completed"]
        assert [publication.published for publication in publications] == [True, True]
    history_df = snapshots.read_snapshots(
        spark, publish_dir, etl.METRICS_DATASET, DAILY_METRICS
    )
    assert dict(history_df.groupBy("run_date").count().collect()) == {
        RUN_DATE: 5,
        next_day: 1,
    }


def test_republishing_run_replaces_only_its_snapshot(spark, tmp_path):
    publish_dir = str(tmp_path)

    def count_extract_rows_by_day():
        extracts_df = snapshots.read_snapshots(
            spark, publish_dir, etl.EXTRACT_DATASET, ENRICHED_SALES
        )
        assert extracts_df.filter("run_date != processing_date").isEmpty()
        return {
            run_date.day: count
            for run_date, count in extracts_df.groupBy("run_date").count().collect()
        }

    runs = [make_change_record(1, 2)] * 150 + [
        make_change_record(2, 3),
        make_change_record(3, 4),
    ]
    daily_run.backfill_snapshots(batches(spark, runs), publish_dir)
    assert count_extract_rows_by_day() == {2: 100, 3: 1, 4: 1}
    reruns = [
        make_change_record(2, 3),
        make_change_record(4, 3),
        make_change_record(3, 4, revenue=0.0),
    ]
    daily_run.backfill_snapshots(batches(spark, reruns), publish_dir)
    assert count_extract_rows_by_day() == {2: 100, 3: 2}


def test_quarantine_overwrites_valid_and_rejected_outputs(spark, tmp_path):
    paths = str(tmp_path / "valid"), str(tmp_path / "rejected")
    intake.quarantine_invalid_rows(
        table(spark, [make_sale(), make_sale(revenue=0.0)]), *paths
    )
    rejected_df = intake.quarantine_invalid_rows(table(spark, EDGE_CASE_SALES), *paths)
    assert read_table(spark, paths[0]).count() == 8
    assert sorted(values(rejected_df, "transaction_id", "reason")) == [
        (4, "zero_revenue"),
        (5, "negative_revenue"),
        (6, "missing_revenue"),
    ]


def test_storage_savings_are_consistent_with_measured_bytes(spark, tables):
    raw_df = read_table(spark, f"{tables('sf0.01')}/raw_transactions.parquet")
    measurements = {
        (row.dataset, row.compression): row
        for row in capacity.measure_storage(raw_df).collect()
    }
    uncompressed = measurements["raw_transactions", "uncompressed"]
    compressed = measurements["raw_transactions", "zstd"]
    rollup = measurements["daily_metrics", "zstd"]
    assert len(measurements) == 6
    assert (uncompressed.record_count, uncompressed.total_saving_pct) == (
        raw_df.count(),
        0,
    )
    assert 0 < rollup.stored_bytes < compressed.stored_bytes < uncompressed.stored_bytes
    assert 100 - rollup.total_saving_pct == pytest.approx(
        (100 - compressed.compression_saving_pct)
        * (100 - rollup.aggregation_saving_pct)
        / 100
    )


def test_measure_storage_keeps_one_temp_copy_at_a_time(spark, monkeypatch):
    written_paths = []

    def write_table_spy(df, path, codec):
        assert not any(
            files.exists(spark, previous_path) for previous_path in written_paths
        )
        written_paths.append(path)
        write_table(df, path, codec)

    monkeypatch.setattr(capacity, "write_table", write_table_spy)
    capacity.measure_storage(table(spark, EDGE_CASE_SALES))
    assert len(written_paths) == 6


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_measured_bytes_match_full_table_size(spark, request, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    raw_df = read_table(spark, f"{data_dir}/raw_transactions.parquet")
    raw_df.write.parquet(str(tmp_path / "copy"), compression="snappy")
    expected_bytes = sum(
        file.stat().st_size for file in (tmp_path / "copy").glob("*.parquet")
    )
    savings_df = measured_storage_savings(spark, data_dir)
    row = savings_df.filter(
        "dataset = 'raw_transactions' AND compression = 'snappy'"
    ).first()
    assert (row.record_count, row.stored_bytes) == (raw_df.count(), expected_bytes)


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_output_readiness_reflects_run_progress(spark, request, shop):
    assert values(output_readiness(spark, request.getfixturevalue(shop))) == [
        ("before", "no_data", False, False),
        ("metrics_written", "no_data", True, False),
        ("after", "completed", True, True),
    ]


def test_stored_extract_is_subset_of_enriched_sales(spread, odd_shop):
    extract_df = etl_sample_extract(spread, odd_shop)
    assert extract_df.count() == 100
    assert extract_df.exceptAll(enrich_transactions(spread, odd_shop)).isEmpty()
