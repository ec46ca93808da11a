"""Tests for the synthetic transaction generator."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tallyhouse.plans.generate import generate_table
from tallyhouse.queries.common import load_history
from tallyhouse.queries.etl import generate_transactions
from tallyhouse.sources.generator import generate_synthetic_transactions
from tests.compare import assert_same_rows
from tests.shop import parse_utc, values

EXPECTED_RANGES = {
    "product_id": (0, 49),
    "customer_id": (0, 1999),
    "revenue": (5, 105),
    "cost": (3, 63),
}


def test_columns_are_uniform_and_independent(spread, tables):
    pdf = generate_transactions(spread, tables("sf0.01")).toArrow().to_pandas()
    row_count = len(pdf)
    assert sorted(pdf.transaction_id) == list(range(row_count))
    assert not pdf.isna().any(axis=None)
    assert set(pdf.date) == {"2024-02-01"}
    assert set(pdf.timestamp) == {parse_utc("2024-02-01")}
    for column, (low, high) in EXPECTED_RANGES.items():
        assert (pdf[column].min(), pdf[column].max()) == pytest.approx(
            (low, high), abs=0.1
        )
        assert low <= pdf[column].min() and pdf[column].max() <= high
        assert abs(pdf[column].mean() - (low + high) / 2) < 5 * pdf[column].sem()
    assert np.abs(
        pdf[list(EXPECTED_RANGES)].corr().to_numpy() - np.eye(4)
    ).max() < 5 / np.sqrt(row_count)


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_generated_row_count_matches_history(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    assert (
        generate_transactions(spark, data_dir).count()
        == load_history(spark, data_dir).count()
    )


def test_seeded_output_is_independent_of_parallelism(spark):
    single_task_session = spark.newSession()
    single_task_session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    options = {"run_time": parse_utc("2024-02-01"), "seed": 3}
    assert_same_rows(
        *(
            generate_synthetic_transactions(s, 500, **options)
            for s in (spark, single_task_session)
        )
    )


def test_unseeded_outputs_differ_but_are_stable_across_actions(spark):
    first_df = generate_synthetic_transactions(spark, 20)
    second_df = generate_synthetic_transactions(spark, 20)
    assert values(first_df) == values(first_df)
    assert values(first_df, "revenue") != values(second_df, "revenue")
    ((timestamp,),) = set(values(first_df, "timestamp"))
    assert abs(dt.datetime.now(dt.UTC) - timestamp) < dt.timedelta(minutes=5)


def test_distributes_transactions_across_days(spark):
    df = generate_synthetic_transactions(
        spark, 4, run_time=parse_utc("2024-03-01"), days=3
    )
    assert [day[5:] for (day,) in values(df, "date")] == [
        "03-01",
        "02-29",
        "02-28",
        "03-01",
    ]


def test_generate_table_overwrites_existing_table_and_reports_size(spark, tmp_path):
    generate_table(spark, str(tmp_path / "raw"), 3000)
    _, record_count, approx_size_mb = generate_table(spark, str(tmp_path / "raw"), 2048)
    assert (record_count, approx_size_mb) == (2048, 2048 * 1000 / 2**20)


def test_rejects_invalid_sizes(spark):
    with pytest.raises(ValueError, match="at least"):
        generate_synthetic_transactions(spark, 10, products=0)
