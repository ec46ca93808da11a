"""Test each query's boundary conditions on small datasets with hand-computed expected results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tallyhouse.queries import (
    customers,
    etl,
    products,
    quality,
    reports,
    streams,
    trends,
)
from tests.shop import (
    make_change_record,
    make_sale,
    parse_utc,
    values,
    write_shop_tables,
)

day = dt.date.fromisoformat


class Example(NamedTuple):
    query: Callable
    sales: list[dict]
    expected: list[tuple]
    columns: str = ""
    other_tables: dict[str, list[dict]] = {}


def make_report_request(request_id: int, report: str, **parameters) -> dict:
    return dict(
        request_id=request_id,
        requested_at=parse_utc("2024-02-01"),
        report=report,
        **parameters,
    )


def make_line_item(
    order_key: int, part_key: int, quantity: float | None, price: float, discount: float
) -> dict:
    columns = ("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    return dict(
        zip(columns, (order_key, part_key, quantity, price, discount), strict=True)
    )


def make_basket_sales(
    first_customer_id: int, basket_count: int, *product_ids: int
) -> list[dict]:
    customer_ids = range(first_customer_id, first_customer_id + basket_count)
    return [
        make_sale(1, product_id, customer_id)
        for customer_id in customer_ids
        for product_id in product_ids
    ]


def make_daily_sales(revenue_by_date: dict[str | None, float]) -> list[dict]:
    return [
        make_sale(revenue=revenue, at=date) for date, revenue in revenue_by_date.items()
    ]


EXAMPLES = [
    Example(
        reports.answer_daily_requests,
        make_daily_sales(
            {"2024-01-01": 30, "2024-01-02": 10, "2024-01-03": 20, None: 40}
        ),
        [
            *[
                (1, 1, "2024-01-03"),
                (1, 2, "2024-01-02"),
                (1, 3, "2024-01-01"),
                (1, 4, None),
            ],
            *[(2, 1, "2024-01-03"), (2, 2, "2024-01-01")],
            (3, 1, "2024-01-03"),
            (7, 1, None),
        ],
        "request_id row_position date",
        {
            "report_requests": [
                make_report_request(1, "daily"),
                make_report_request(2, "daily", day_count=2, min_revenue=20.0),
                make_report_request(3, "daily", day_count=-2, min_revenue=20.0),
                make_report_request(4, "daily", day_count=0),
                make_report_request(5, "daily", min_revenue=math.nan),
                make_report_request(6, "Daily"),
                make_report_request(7, "daily", min_revenue=30.5),
                make_report_request(8, "daily", day_count=-4),
            ]
        },
    ),
    Example(
        reports.answer_product_requests,
        [
            make_sale(1, 9, 1, 20, 5),
            make_sale(None, 3, 1, 20, None),
            make_sale(3, 5, 1, 8, 10),
            make_sale(4, None),
        ],
        [
            (1, 1, 3, 20, 0, 0, None),
            *[
                (2, 1, 3, 20, 0, 0, None),
                (2, 2, 9, 20, 15, 1, 0.75),
                (2, 3, 5, 8, -2, 1, -0.25),
            ],
        ],
        other_tables={
            "report_requests": [
                make_report_request(1, "products", top_n=1, day_count=0),
                make_report_request(2, "products"),
                make_report_request(3, "products", top_n=-1),
                make_report_request(4, "products ", top_n=1),
            ]
        },
    ),
    Example(
        etl.local_day_metrics,
        # DST ends on 2023-11-05 in New York, making a 25-hour day: 04:00 UTC to 05:00 UTC the next day.
        make_daily_sales(
            {
                "2023-11-05 03:59:59": 1,
                "2023-11-05 04:00": 2,
                "2023-11-06 04:59:59": 4,
                "2023-11-06 05:00": 8,
                None: 16,
            }
        ),
        [("2023-11-04", 1), ("2023-11-05", 6), ("2023-11-06", 8), (None, 16)],
        "date total_revenue",
    ),
    Example(
        etl.order_lines_etl,
        [],
        [("2000-01-01", 110, 40, 0.4, 2, 1, 1)],
        other_tables={
            "lineitem": [
                make_line_item(1, 1, 2, 200, 0.5),
                make_line_item(1, 1, None, 10, 0),
                make_line_item(1, 1, 1, 10, 1),
                make_line_item(2, 1, 1, 10, 0),
                make_line_item(1, 2, 1, 10, 0),
            ],
            "orders": [
                {
                    "o_orderkey": 1,
                    "o_custkey": 7,
                    "o_orderdate": dt.datetime(2000, 1, 1),
                }
            ],
            "part": [{"p_partkey": 1, "p_retailprice": 50.0}],
        },
    ),
    Example(
        etl.net_daily_revenue,
        [
            *(make_sale(revenue=r) for r in (40, -10, 0, math.nan)),
            make_sale(revenue=-5, at="2024-01-02"),
        ],
        [("2024-01-01", 40, 1, 10, 30, 0.25), ("2024-01-02", 0, 1, 5, -5, None)],
    ),
    Example(
        reports.days_above_revenue,
        make_daily_sales(
            {"2024-01-01": 10, "2024-01-02": 20, "2024-01-03": 30, None: 40}
        ),
        [("2024-01-02",), ("2024-01-03",), (None,)],
        "date",
    ),
    Example(
        trends.period_metrics,
        [
            *make_daily_sales({"2024-01-28": 1, "2024-01-29": 2, "2024-02-01": 4}),
            make_sale(date="2024-1-30"),
        ],
        [
            *[("week", day("2024-01-22"), 1, 1), ("week", day("2024-01-29"), 6, 1)],
            *[("month", day("2024-01-01"), 3, 1), ("month", day("2024-02-01"), 4, 1)],
            ("all", None, 7, 1),
        ],
        "grain period_start total_revenue unique_customers",
    ),
    Example(
        trends.trailing_week_metrics,
        make_daily_sales({"2024-01-01": 1, "2024-01-02": 2, "2024-01-10": 4}),
        [
            (day("2024-01-01"), 1, 1),
            *[(dt.date(2024, 1, day_of_month), 3, 1) for day_of_month in range(2, 8)],
            *[
                (day("2024-01-08"), 2, 1),
                (day("2024-01-09"), None, 0),
                (day("2024-01-10"), 4, 1),
            ],
        ],
        "sale_day total_revenue unique_customers",
    ),
    Example(
        trends.daily_revenue_trend,
        make_daily_sales({"2024-01-25": 10, "2024-01-26": 5, "2024-02-01": 30}),
        [
            (day("2024-01-25"), 10, None, None, 10, 10),
            (day("2024-01-26"), 5, 0.5, None, 15, 15),
            (day("2024-01-27"), 0, 0, None, 15, 15),
            *[
                (dt.date(2024, 1, day_of_month), 0, None, None, 15, 15)
                for day_of_month in range(28, 32)
            ],
            (day("2024-02-01"), 30, None, 3, 30, 45),
        ],
    ),
    Example(
        trends.daily_revenue_anomalies,
        make_daily_sales(
            {
                str(day("2024-01-01") + dt.timedelta(days=day_offset)): revenue
                for day_offset, revenue in enumerate(
                    [1] * 7 + [10] * 7 + [30] * 7 + [900] * 7 + [9.75, 10, 30, 30.25]
                )
            }
        ),
        [
            (day("2024-01-29"), 9.75, 20, "low"),
            (day("2024-01-30"), 10, 20, "normal"),
            (day("2024-01-31"), 30, 20, "normal"),
            (day("2024-02-01"), 30.25, 20, "high"),
        ],
    ),
    Example(
        streams.stream_hourly_revenue,
        make_daily_sales(
            {
                "2024-01-01 12:00": 10,
                "2024-01-01 12:59:59.999": 6,
                "2024-01-01 13:00": 0,
                None: 1,
            }
        ),
        [
            (parse_utc("2024-01-01 12:00"), 2, 0, 16, 8),
            (parse_utc("2024-01-01 13:00"), 0, 1, None, None),
        ],
    ),
    Example(
        quality.column_profile,
        [
            make_sale(
                5,
                None,
                1,
                0.0,
                math.nan,
                timestamp=parse_utc("1970-01-01 00:00:01.5"),
                date="",
            ),
            make_sale(-2, None, 1, -0.0, 2.5, at=None),
        ],
        [
            ("transaction_id", 2, 0, 0, 2, -2, 5),
            ("product_id", 2, 2, 0, 0, None, None),
            ("customer_id", 2, 0, 0, 1, 1, 1),
            ("revenue", 2, 0, 0, 1, 0, 0),
            ("cost", 2, 0, 1, 1, 2.5, 2.5),
            ("timestamp", 2, 1, 0, 1, 1.5, 1.5),
            ("date", 2, 1, 0, 1, None, None),
        ],
    ),
    Example(
        quality.daily_quality_report,
        [
            *[make_sale(None, 1, None, math.nan, math.nan)] * 2,
            make_sale(2, None, at="2024-01-02 00:00", date="2024-01-01"),
            make_sale(date=None),
            make_sale(at=None),
        ],
        [("2024-01-01", 3, 2, 2, 2, 1, 2, 1, 1), (None, 2, 0, 0, 0, 0, 0, 1, 0)],
    ),
    Example(
        quality.duplicate_overstatement,
        [
            make_sale(1),
            make_sale(1),
            make_sale(2, revenue=5),
            make_sale(2, revenue=0, at="2024-01-01 13:00"),
        ],
        [("2024-01-01", 3, 1, 25, 10, 15)],
    ),
    Example(
        quality.reconcile_rollups,
        [
            make_sale(1, 1),
            make_sale(None, 1, cost=None, at=None),
            make_sale(3, None),
            make_sale(4, revenue=-1),
        ],
        [
            ("enriched", 3, 30, 12, 2, True),
            ("daily_metrics", 2, 30, 12, 2, True),
            ("product_metrics", 1, 20, 6, 1, False),
        ],
    ),
    Example(
        quality.batch_lateness,
        [make_sale(1), make_sale(1), make_sale(None)],
        [(0, 2, 1, 10), (-1, 1, 0, 10), (None, 1, 0, 0)],
        "days_late change_count known_count total_revenue",
        {
            "transaction_batches": [
                *[make_change_record(1, 2, 1, at="2024-02-01 23:59")] * 2,
                make_change_record(2, 2, None, revenue=-3, at="2024-02-01 00:00"),
                make_change_record(3, 2, 8, at="2024-02-02 00:00"),
                make_change_record(4, 2, 9, revenue=math.nan, at=None),
            ]
        },
    ),
    Example(
        quality.batch_revenue_drift,
        [make_sale(revenue=revenue) for revenue in (1, 2, 3, 4)],
        [(day("2024-02-02"), 2, 3.5, 2.5, 0.5), (day("2024-02-03"), 1, 9, 2.5, 1)],
        other_tables={
            "transaction_batches": [
                make_change_record(change_id, run_day, revenue=revenue)
                for change_id, (run_day, revenue) in enumerate(
                    [(2, 3), (2, 4), (3, 9), (4, 0)]
                )
            ]
        },
    ),
    Example(
        products.product_daily_metrics,
        [
            make_sale(1, 1, 1, 10, 5),
            make_sale(None, 1, 1, 40, 0),
            make_sale(cost=None, at=None),
            make_sale(4, None),
        ],
        [("2024-01-01", 1, 50, 45, 1, 0.75), (None, 1, 10, 0, 1, None)],
    ),
    Example(
        products.top_products_per_day,
        [
            *(make_sale(1, product_id) for product_id in range(11)),
            make_sale(1, None, revenue=90),
            make_sale(at=None),
        ],
        [
            *[("2024-01-01", n + 1, n, 10, 1, 0.05) for n in range(10)],
            (None, 1, 1, 10, 1, 1),
        ],
    ),
    Example(
        products.product_revenue_share,
        [
            make_sale(1, 7),
            make_sale(1, 2),
            make_sale(1, 9, revenue=20),
            make_sale(1, None, revenue=500),
        ],
        [(9, 1, 20, 0.5, 0.5), (2, 2, 10, 0.25, 0.75), (7, 3, 10, 0.25, 1)],
    ),
    Example(
        products.loss_making_products,
        [
            make_sale(1, 1, 1, 10, 20),
            make_sale(1, 1, 1, 90, 45),
            make_sale(cost=None),
            make_sale(1, 2, 1, 10, 10),
        ],
        [(1, 2, 1, 10, -0.25, 0.35)],
    ),
    Example(
        products.product_margin_percentiles,
        [
            *(make_sale(1, 1, 1, 8, cost) for cost in (8, 6, 0, None)),
            make_sale(1, 2, 1, 8, 4),
        ],
        [(1, 3, 0.05, 0.25, 0.85), (2, 1, 0.5, 0.5, 0.5)],
    ),
    Example(
        products.unusual_transactions,
        [make_sale(revenue=revenue) for revenue in (1, 1, 1, 2, 3, 10, 10.5, 10.5)],
        [(1, 1, 1, 10.5, 2, 5.25)] * 2,
    ),
    Example(
        products.product_groups,
        # Products 1 and 2 co-occur in exactly 2 of 40 baskets, 4 and 5 in 2 of 41, and 6 and 7 in only one.
        [
            *make_basket_sales(0, 2, 1, 2),
            *make_basket_sales(10, 2, 2, 3),
            *make_basket_sales(100, 36, 1),
            *make_basket_sales(200, 2, 4, 5),
            *make_basket_sales(300, 39, 4),
            *make_basket_sales(400, 1, 6, 7, 7),
        ],
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
    ),
    Example(
        customers.customer_metrics,
        [
            make_sale(),
            make_sale(None, None, 1, 10, 8, at="2024-01-03"),
            make_sale(3, 1, 2, cost=None, at=None),
        ],
        [
            (
                1,
                20,
                8,
                1,
                0.4,
                1,
                parse_utc("2024-01-01 12:00"),
                parse_utc("2024-01-03"),
            ),
            (2, 10, 0, 1, None, 1, None, None),
        ],
    ),
    Example(
        customers.new_and_returning_customers,
        [
            *[make_sale(), make_sale(), make_sale(customer_id=None)],
            *[make_sale(at="2024-01-03"), make_sale(1, 1, 2, 5, at="2024-01-03")],
        ],
        [(day("2024-01-01"), 1, 0, 20, 0, 1), (day("2024-01-03"), 1, 1, 5, 10, 2)],
    ),
    Example(
        customers.cohort_retention,
        [
            make_sale(at="2023-11-30 23:59:59"),
            make_sale(1, 1, 2, at="2023-11-01"),
            make_sale(at="2024-01-01"),
        ],
        [(day("2023-11-01"), 0, 2, 2, 1, 20), (day("2023-11-01"), 2, 2, 1, 0.5, 10)],
    ),
    Example(
        customers.customer_rfm_scores,
        [
            make_sale(1, 1, 1, at="2024-01-01"),
            make_sale(1, 1, 2, at="2024-01-31 23:59"),
            *[make_sale(1, 1, 3, at="2024-01-31 00:00")] * 2,
            *[make_sale(1, 1, 4, at="2024-01-01"), make_sale(1, 1, 4, at="2024-02-02")],
        ],
        [
            (1, 31, 1, 10, 1, 1, 1),
            (2, 1, 1, 10, 2, 1, 1),
            (3, 1, 1, 20, 2, 1, 3),
            (4, -1, 2, 20, 4, 4, 3),
        ],
    ),
    Example(
        customers.customer_purchase_history,
        [
            make_sale(revenue=5, at="2024-01-01 12:00:00.000001"),
            make_sale(),
            make_sale(),
            make_sale(at=None),
        ],
        [
            (1, 1, parse_utc("2024-01-01 12:00"), 2, 20, 20, None),
            (1, 2, parse_utc("2024-01-01 12:00:00.000001"), 1, 5, 25, 1e-6),
        ],
    ),
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    def run_example(example: Example, work_dir) -> list[tuple]:
        data_dir = write_shop_tables(
            work_dir, raw_transactions=example.sales, **example.other_tables
        )
        return values(example.query(spark, data_dir), *example.columns.split())

    with ThreadPoolExecutor(6) as pool:
        yield {
            e.query: pool.submit(run_example, e, tmp_path_factory.mktemp("shop"))
            for e in EXAMPLES
        }


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_rows(answers, example):
    def normalize_rows(rows: list[tuple]) -> list[list]:
        rounded_rows = [
            [round(v, 9) + 0.0 if type(v) in (int, float) else v for v in r]
            for r in rows
        ]
        return sorted(rounded_rows, key=lambda row: list(map(str, row)))

    assert normalize_rows(answers[example.query].result()) == normalize_rows(
        example.expected
    )
