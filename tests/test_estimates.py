"""Test that sketch and sampling estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import least, length, lit, row_number, xxhash64

from tallyhouse.functions.draws import content_hash, uniform_draw
from tallyhouse.operators import sampling, sketches
from tallyhouse.queries import common, estimates, etl
from tests.compare import assert_same_rows, run_sql
from tests.shop import to_arrow_table, make_sale, values, write_shop_tables


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tables, odd_shop, empty_shop):
    return {"sample": tables("sf0.01"), "odd": odd_shop, "empty": empty_shop}[
        request.param
    ]


@pytest.fixture(scope="module")
def sales(data_dir) -> pd.DataFrame:
    return (
        run_sql(etl.ENRICHED_SALES_SQL, data_dir)
        .to_pandas()
        .fillna({"date": "undated"})
    )


def assert_close_counts(estimated, exact):
    estimated = np.asarray(estimated)
    exact = np.asarray(exact)
    assert (np.abs(estimated - exact) <= np.maximum(0.05 * exact, 2)).all()
    assert (estimated[exact == 0] == 0).all()


def test_approx_daily_metrics_are_within_tolerance(spark, data_dir):
    distinct_count_columns = ["unique_products", "unique_customers"]
    estimated = (
        estimates.approx_daily_metrics(spark, data_dir).toArrow().sort_by("date")
    )
    exact = run_sql(common.DAILY_METRICS_SQL, data_dir).sort_by("date")
    assert_same_rows(
        estimated.drop_columns(distinct_count_columns),
        exact.drop_columns(distinct_count_columns),
    )
    for column in distinct_count_columns:
        assert_close_counts(estimated[column], exact[column])


def test_approx_period_customers_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT grain, CAST(date_trunc(nullif(grain, 'all'), sale_day) AS DATE) AS period_start,
               count(DISTINCT sale_day) AS active_days,
               count(DISTINCT customer_id) AS unique_customers
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain
              FROM {common.DATED_SALES_SQL} WHERE customer_id IS NOT NULL)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    exact = run_sql(sql, data_dir)
    periods_df = estimates.approx_period_customers(spark, data_dir)
    estimated = periods_df.orderBy("grain", "period_start").toArrow()
    assert_same_rows(estimated.select(range(3)), exact.select(range(3)))
    assert_close_counts(estimated["unique_customers"], exact["unique_customers"])


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(2_000_000).selectExpr(
        "id % 1000001 AS customer_id", "concat('2024-01-0', id % 2 + 1) AS date"
    )
    daily_sketches_df = spark.createDataFrame(
        sketches.build_daily_customer_sketches(df).toArrow()
    )
    assert daily_sketches_df.agg(F.max(length("customer_sketch"))).first()[0] < 40_000
    (overall,) = sketches.estimate_period_customers(
        daily_sketches_df, ["all"]
    ).collect()
    assert_close_counts([overall.unique_customers], [1_000_001])


def test_approx_revenue_percentiles_are_within_rank_error(spark, data_dir, sales):
    rows = (
        estimates.approx_revenue_percentiles(spark, data_dir)
        .fillna("undated")
        .collect()
    )
    assert sorted(row.date for row in rows) == sorted(set(sales.date))
    for date, count, *percentiles in rows:
        revenues = sales.revenue[sales.date == date]
        assert count == len(revenues)
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (revenues == estimate).any()
            assert (revenues < estimate).mean() <= quantile + 0.005
            assert (revenues <= estimate).mean() >= quantile - 0.005


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    heavy_hitters = estimates.approx_dominant_keys(spark, data_dir).collect()
    for kind in ("product", "customer"):
        sql = f"SELECT {kind}_id AS id FROM {common.SALES_SQL} WHERE id IS NOT NULL"
        counts = run_sql(sql, data_dir)["id"].to_pandas().value_counts()
        estimated = {
            row.key_id: row.estimated_count
            for row in heavy_hitters
            if row.key_kind == kind
        }
        assert set(counts.index[counts >= 0.005 * counts.sum()]) <= set(estimated)
        for key, count in estimated.items():
            assert counts[key] >= 0.004 * counts.sum()
            assert abs(count - counts[key]) <= 0.001 * counts.sum()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS product_id",
        "CASE WHEN id < 3 THEN 9 END AS customer_id",
    )
    heavy_hitters = sorted(map(tuple, sketches.find_heavy_hitters(df).collect()))
    assert heavy_hitters == [
        ("customer", 9, 3),
        ("product", -1, pytest.approx(5000, abs=350)),
    ]


def test_daily_sample_is_deterministic_subset_of_expected_size(
    spark, spread, data_dir, sales
):
    sample_df = estimates.random_extract_per_day(spark, data_dir)
    sample_sizes = dict(sample_df.fillna("undated").groupBy("date").count().collect())
    assert sample_sizes == sales.date.value_counts().clip(upper=100).to_dict()
    assert sample_df.exceptAll(common.load_sales(spark, data_dir)).isEmpty()
    assert_same_rows(sample_df, estimates.random_extract_per_day(spread, data_dir))


def test_daily_sample_selects_duplicate_rows_independently(spark, tmp_path):
    days = [f"2024-01-{day:02d}" for day in range(1, 21)]
    rows = [make_sale(max(i, 0), at=day) for day in days for i in range(-299, 601)]
    sales_df = common.load_sales(
        spark, write_shop_tables(tmp_path, raw_transactions=rows)
    )

    def sample_transaction_ids(seed):
        sample_df = sampling.sample_rows_per_day(sales_df, seed=seed)
        return sample_df.toArrow()["transaction_id"].to_numpy()

    sampled_ids = sample_transaction_ids(0)
    bin_fractions = np.histogram(sampled_ids, [0, 1, 301, 601])[0] / len(sampled_ids)
    assert bin_fractions == pytest.approx([1 / 3] * 3, abs=0.05)
    assert sorted(sampled_ids) != sorted(sample_transaction_ids(1))


@pytest.mark.parametrize("session", ["spark", "spread"])
def test_daily_sample_matches_bottom_k_reference_with_duplicates(
    request, tmp_path, session
):
    days = ("2024-01-01", "", None)
    rows = [make_sale(i, date=day) for day in days for i in range(900)]
    rows += (
        rows[::3]
        + rows[::15] * 6
        + [make_sale(7)] * 1500
        + [make_sale(at="2024-01-02")] * 2
    )
    rows += [
        make_sale(None, None, None, cost=cost, at=None) for cost in (None, float("nan"))
    ] * 200
    data_dir = write_shop_tables(tmp_path, raw_transactions=rows)
    sales_df = common.load_sales(request.getfixturevalue(session), data_dir)

    duplicate_index = (
        row_number()
        .over(Window.partitionBy(*sales_df.columns).orderBy("date"))
        .cast("long")
    )
    random_value = uniform_draw(
        xxhash64(content_hash(sales_df.columns), duplicate_index), 0, "extract"
    )
    rank = row_number().over(Window.partitionBy("date").orderBy("draw"))
    expected_df = (
        sales_df.withColumn("draw", random_value)
        .withColumn("place", rank)
        .where("place <= 100")
    )
    assert_same_rows(
        sampling.sample_rows_per_day(sales_df), expected_df.select(*sales_df.columns)
    )


@pytest.mark.parametrize("size", [10_000, 200_000])
def test_daily_sample_groups_bounded_number_of_full_rows(spark, size):
    df = spark.range(size).selectExpr("id * 9 DIV 10 AS id", "'2024-01-01' AS date")
    df_class = type(df)
    with mock.patch.object(
        df_class, "groupBy", autospec=True, side_effect=df_class.groupBy
    ) as group_by_spy:
        assert sampling.sample_rows_per_day(df).count() == 100
    group_by_args = [call.args for call in group_by_spy.call_args_list]
    full_row_count = sum(
        input_df.count() for input_df, *keys in group_by_args if "id" in map(str, keys)
    )
    assert 100 <= full_row_count < 500


def test_undersized_sample_from_non_unique_key_raises(spark):
    df = spark.range(5000).withColumn("date", lit("2024-01-01"))
    non_unique_key = least("id", lit(500))
    with pytest.raises(SparkRuntimeException, match="not unique"):
        sampling.sample_rows_per_day(df, non_unique_key).collect()


def test_sampled_product_revenue_is_deterministic_and_within_tolerance(
    spark, spread, data_dir, sales
):
    estimated_df = estimates.sampled_product_revenue(spark, data_dir)
    assert_same_rows(estimated_df, estimates.sampled_product_revenue(spread, data_dir))
    estimates_by_product = {row.product_id: row for row in estimated_df.collect()}
    for product_id, revenues in (
        sales.astype({"revenue": float}).groupby("product_id").revenue
    ):
        row = estimates_by_product.pop(product_id, None)
        assert row is None or row.estimated_count == 10 * row.sampled_count <= 10 * len(
            revenues
        )
        if len(revenues) >= 200:
            assert abs(row.estimated_count - len(revenues)) <= 15 * np.sqrt(
                len(revenues)
            )
            assert abs(row.estimated_revenue - revenues.sum()) <= 15 * np.sqrt(
                (revenues**2).sum()
            )
    assert not estimates_by_product


@pytest.mark.parametrize(
    "query", [estimates.random_extract_per_day, estimates.sampled_product_revenue]
)
def test_sampling_is_independent_of_file_layout_and_row_order(
    spark, tables, tmp_path, query
):
    rows = pq.read_table(f"{tables('sf0.01')}/raw_transactions.parquet").to_pylist()
    reordered_dir = write_shop_tables(tmp_path, raw_transactions=rows[::-1])
    assert_same_rows(query(spark, reordered_dir), query(spark, tables("sf0.01")))


def test_sampling_is_unbiased_across_partitions_with_identical_file_names_and_sizes(
    spark, tmp_path
):
    for till in range(300):
        partition_dir = tmp_path / "raw_transactions.parquet" / f"till={till}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table(make_sale(1, product_id) for product_id in range(20)),
            partition_dir / "0.parquet",
        )
    counts = values(
        estimates.sampled_product_revenue(spark, str(tmp_path)), "estimated_count"
    )
    assert [count for (count,) in counts] == pytest.approx(
        [300] * 20, abs=15 * 300**0.5
    )
    sampled_products = values(
        estimates.random_extract_per_day(spark, str(tmp_path)), "product_id"
    )
    assert (len(sampled_products), len(set(sampled_products)) >= 17) == (100, True)


def test_revenue_estimate_samples_identical_rows_independently(spark):
    duplicates_df = spark.range(200_000).selectExpr("7L AS product_id", "2F AS revenue")
    sampled_count = (
        sampling.estimate_product_revenue(duplicates_df).first().sampled_count
    )
    assert sampled_count == pytest.approx(20_000, rel=0.03)
