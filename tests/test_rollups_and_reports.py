"""Test enrichment, rollups and reports on datasets small enough to verify by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import asc_nulls_last

from tallyhouse import schemas
from tallyhouse.functions.days import parse_strict_date
from tallyhouse.operators import reports, rollups
from tallyhouse.operators.changes import deduplicate
from tallyhouse.operators.enrich import (
    enrich,
    get_rejected_rows,
    filter_valid_sales,
    with_margin,
)
from tallyhouse.operators.sampling import take_rows
from tests.compare import assert_same_rows
from tests.shop import (
    EDGE_CASE_SALES,
    EDGE_CASE_DATES,
    RUN_DATE,
    make_sale,
    table,
    parse_utc,
    values,
)


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, EDGE_CASE_SALES)


@pytest.fixture(scope="module")
def sales(raw):
    return enrich(raw, RUN_DATE)


@pytest.fixture(scope="module")
def daily(spark, sales):
    return spark.createDataFrame(rollups.daily_metrics(sales).toArrow())


def test_enriched_sales_match_declared_schema(sales):
    assert sales.schema.simpleString() == schemas.ENRICHED_SALES.simpleString()


def test_union_of_valid_and_rejected_rows_equals_input(raw):
    assert_same_rows(
        filter_valid_sales(raw).union(get_rejected_rows(raw).drop("reason")), raw
    )


def test_enrich_drops_nan_revenue_and_keeps_nan_cost_with_null_profit(spark):
    raw_df = table(spark, [make_sale(1, revenue=math.nan), make_sale(2, cost=math.nan)])
    (row,) = enrich(raw_df).collect()
    assert math.isnan(row.cost)
    assert (row.transaction_id, row.profit, row.profit_margin) == (2, None, None)


def test_processing_date_defaults_to_today(raw):
    start_date = dt.datetime.now(dt.UTC).date()
    assert (
        start_date
        <= enrich(raw).first().processing_date
        <= dt.datetime.now(dt.UTC).date()
    )


def test_margin_of_zero_revenue_is_null(spark):
    assert (
        with_margin(table(spark, [make_sale(revenue=0.0)])).first().profit_margin
        is None
    )


def test_daily_metrics_support_decimal_amounts_and_narrow_integer_ids(spark):
    schema = (
        "transaction_id int, product_id int, customer_id smallint, "
        "revenue decimal(9, 2), cost decimal(9, 2), date string"
    )
    rows = [
        (n, n, -n, Decimal("0.10"), Decimal("0.05"), "2024-01-01") for n in range(3)
    ]
    metrics = rollups.daily_metrics(enrich(spark.createDataFrame(rows, schema)))
    assert values(metrics) == [("2024-01-01", 0.3, 0.15, 0.5, 3, 3, 3)]


def test_daily_metrics(daily):
    assert values(reports.sort_by_date_desc(daily)) == [
        ("2024-01-05", 4, None, None, 1, 1, 1),
        ("2024-01-04", 16, 8, 0.5, 0, 1, 1),
        ("2024-01-03", 150, 20, 0.25, 2, 1, 1),
        ("2024-01-01", 150, 70, pytest.approx(0.25 / 3), 3, 2, 2),
        (None, 8, 6, 0.75, 1, 1, 1),
    ]


def test_customer_metrics_include_duplicate_sales_and_count_distinct_products(spark):
    rows = [make_sale(1, 5, 1, 10, 5, at="2024-01-02")] * 2 + [
        make_sale(1, 6, 1, 4, 5, at="2024-01-03")
    ]
    rows += [
        make_sale(None, None, 1, 8, math.nan, at="2024-01-01"),
        make_sale(2, 7, 1, 0),
        make_sale(3, 5, None),
    ]
    rows += [make_sale(None, None, 2, 3, None, at=None)]
    metrics = rollups.compute_customer_metrics(enrich(table(spark, rows)))
    assert sorted(values(metrics)) == [
        (1, 32, 9, 3, 0.25, 2, parse_utc("2024-01-01"), parse_utc("2024-01-03")),
        (2, 3, 0, 0, None, 0, None, None),
    ]
    assert rollups.compute_customer_metrics(enrich(table(spark, []))).isEmpty()


def test_product_metrics(sales):
    assert values(reports.build_product_report(sales)) == [
        (1, 110, 40, 2, -0.25),
        (2, 110, 30, 2, 0.75),
        (4, 24, 14, 1, 0.625),
        (5, 4, 0, 1, None),
    ]


@pytest.mark.parametrize(
    ("days", "min_revenue", "expected"),
    [
        (3, None, ["05", "04", "03"]),
        (7, 0, ["05", "04", "03", "01", None]),
        (1, 150, ["03"]),
        (7, 151, []),
        (7, math.nan, []),
        (0, None, []),
        (-2, None, ["05", "04", "03"]),
        (-1, 16, ["04", "03"]),
        (-9, None, []),
    ],
)
def test_daily_report_applies_threshold_before_limit(
    daily, days, min_revenue, expected
):
    report = reports.build_daily_report(daily, days, min_revenue)
    assert report.columns == schemas.DAILY_METRICS.names
    assert [row.date and row.date[-2:] for row in report.collect()] == expected


@pytest.mark.parametrize(
    ("top_n", "expected"), [(1, [1]), (3, [1, 2, 4]), (0, []), (-1, [])]
)
def test_product_report_breaks_ties_by_lowest_id(sales, top_n, expected):
    assert [
        row.product_id for row in reports.build_product_report(sales, top_n).collect()
    ] == expected


def test_revenue_ranking_is_consistent_for_small_and_large_limits(spread):
    products = spread.range(1500).selectExpr(
        "id AS product_id", "id % 7 * 1D AS total_revenue"
    )
    ranked_df = reports.rank_by_revenue(products, 1200)
    assert ranked_df.count() == 1200
    assert_same_rows(
        ranked_df.filter("revenue_rank <= 900"), reports.rank_by_revenue(products, 900)
    )


def test_daily_report_raises_on_missing_column(daily):
    with pytest.raises(schemas.MissingColumnsError, match="total_profit"):
        reports.build_daily_report(daily.drop("total_profit"))


def test_row_reduction_includes_invalid_rows(raw, daily):
    assert values(rollups.compute_row_reduction(raw, daily)) == [
        (11, 5, pytest.approx(600 / 11))
    ]


def test_take_rows_returns_unmodified_input_rows(spread, odd_shop):
    sales_df = enrich(
        spread.read.parquet(f"{odd_shop}/raw_transactions.parquet"), RUN_DATE
    )
    assert take_rows(sales_df).count() == 100
    assert_same_rows(take_rows(sales_df, 10_000), sales_df)


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    raw_df = table(
        spark,
        [
            make_sale(date=text)
            for text in (*EDGE_CASE_DATES, "2023-02-29", "2024-02-29")
        ],
    )
    parsed_df = raw_df.select(parse_strict_date("date").alias("day")).dropna()
    assert values(parsed_df) == [(dt.date(2024, 2, 29),)]


def test_deduplication_prefers_numbers_to_nan_and_nan_to_null(spark):
    versions = [make_sale(1, revenue=amount) for amount in (None, math.nan, -math.inf)]
    versions += [make_sale(2, revenue=amount) for amount in (None, math.nan)]
    versions += [make_sale(None, revenue=math.nan)] * 2 + [
        make_sale(None, revenue=-0.0)
    ]
    deduped_df = deduplicate(table(spark, versions))
    sorted_df = deduped_df.orderBy(asc_nulls_last("transaction_id"), "revenue")
    assert [str(row.revenue) for row in sorted_df.collect()] == [
        "-inf",
        "nan",
        "-0.0",
        "nan",
    ]
    assert_same_rows(deduplicate(deduped_df), deduped_df)
