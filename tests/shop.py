"""Helpers for building small test tables. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.tables import TABLE_SCHEMAS

RUN_DATE = dt.date(2024, 2, 1)

ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()
} | {
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_partkey": pa.int64(),
            "l_quantity": pa.float64(),
            "l_extendedprice": pa.float64(),
            "l_discount": pa.float64(),
        }
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "part": pa.schema({"p_partkey": pa.int64(), "p_retailprice": pa.float64()}),
}

# Synthetic missing or malformed date strings that a point-of-sale system should never emit.
EDGE_CASE_DATES = (
    None,
    "",
    " 2023-11-07",
    "2023-11-08 ",
    "2023-11-09\n",
    "2023-1-5",
    "2023-09-31",
)
EDGE_CASE_DATES += ("10/14/2023", "unknown", "../x", "２０２３-11-07", "😀", "￿")


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_sale(
    transaction_id=1, product_id=1, customer_id=1, revenue=10.0, cost=4.0, **overrides
) -> dict:
    """Build a transaction row. ``at`` sets both timestamp and date (default: 2024-01-01 12:00)."""
    event_time = overrides.pop("at", "2024-01-01 12:00")
    return {
        "transaction_id": transaction_id,
        "product_id": product_id,
        "customer_id": customer_id,
        "revenue": revenue,
        "cost": cost,
        "timestamp": event_time and parse_utc(event_time),
        "date": event_time and event_time[:10],
    } | overrides


def make_change_record(change_id: int, run_day: int, *fields, **overrides) -> dict:
    """Build a change record for a sale, with a run date on day ``run_day`` of February 2024."""
    return make_sale(
        *fields, change_id=change_id, run_date=dt.date(2024, 2, run_day), **overrides
    )


EDGE_CASE_SALES = [
    make_sale(1, 1, 10, 100, 50, at="2024-01-01"),
    make_sale(2, 1, 11, 10, 20, at="2024-01-01"),
    make_sale(3, 2, 10, 40, 10, at="2024-01-01"),
    make_sale(4, 3, 12, 0, 5, at="2024-01-01"),
    make_sale(5, 3, 12, -8, 5, at="2024-01-02"),
    make_sale(6, 3, 12, None, 5, at="2024-01-02"),
    make_sale(7, 2, None, 70, None, at="2024-01-03"),
    make_sale(8, None, 13, 80, 60, at="2024-01-03"),
    make_sale(None, 4, 13, 16, 8, at="2024-01-04"),
    make_sale(10, 5, 14, 4, None, at="2024-01-05"),
    make_sale(11, 4, 14, 8, 2, at=None),
]


def to_arrow_table(
    rows: Iterable[dict], table_name: str = "raw_transactions"
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name])


def table(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "raw_transactions"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, table_name))


def batches(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, rows, "transaction_batches")


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]


def write_shop_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write each table as a directory of three Parquet files. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        (output_dir / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = to_arrow_table(rows.get(table_name, [])[part::3], table_name)
            pq.write_table(
                arrow_table,
                output_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_dirty_shop_tables(output_dir: Path, seed: int = 7) -> str:
    """Write tables with assorted data quality issues, many ties, skewed keys and large baskets."""
    rng = random.Random(seed)
    history = [_make_dirty_sale(rng) for _ in range(900)]
    history += (
        rng.choices(history, k=60)
        + [make_sale(77, 1, 1, 12.5, 3.25, at="2023-12-24")] * 300
    )
    for customer_id, product_ids in (
        (1, range(200)),
        (2, range(100, 250)),
        (3, range(190, 260)),
    ):
        history += [
            make_sale(None, product_id, customer_id, at="2023-12-01")
            for product_id in product_ids
        ]
    history += [
        make_sale(transaction_id)
        for transaction_id in (-(2**62), -65, -64, -1, 2**62 - 9)
    ]
    rng.shuffle(history)

    changes = [
        _make_dirty_sale(rng)
        | {"change_id": i, "run_date": dt.date(2024, 2, rng.choice((2, 3)))}
        for i in range(150)
    ]
    changes += [
        make_change_record(900, 2, 77, revenue=0.0),
        make_change_record(901, 2, 10**6, at="2024-02-01"),
    ]
    changes += [
        make_change_record(-5, 5, 77, revenue=-1.0),
        make_change_record(903, 5, None, revenue=None),
    ]

    messages = [
        {
            "message_id": i,
            "received_at": parse_utc("2024-02-08") + dt.timedelta(minutes=7 * i),
            "payload": rng.choice(
                (json.dumps({"revenue": i}), '{"cost": "n/a"}', '{"cost":', None)
            ),
        }
        for i in range(60)
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": parse_utc("2024-02-01"),
            "report": rng.choice(
                ("daily", "daily", "products", "Daily", "products ", None)
            ),
            "day_count": rng.choice(
                (None, 0, 1, 3, -1, -20, 1000, -(2**31), 2**31 - 1)
            ),
            "min_revenue": rng.choice(
                (
                    None,
                    0.0,
                    -1.0,
                    math.nan,
                    math.inf,
                    -math.inf,
                    rng.randrange(1200) / 4,
                )
            ),
            "top_n": rng.choice((None, 0, -1, 1, 4, 2**31 - 1)),
        }
        for i in range(120)
    ]
    line_items = [
        {
            "l_orderkey": rng.choice((1, rng.randrange(25))),
            "l_partkey": rng.choice((None, 1, rng.randrange(9))),
            "l_quantity": rng.choice((None, math.nan, 1.0, 3.0)),
            "l_extendedprice": rng.choice((None, math.nan, 0.0, 19.99, 250.0)),
            "l_discount": rng.choice((None, 0.0, 0.05, 0.1, 1.0)),
        }
        for _ in range(300)
    ]
    order_dates = (None, dt.datetime(1999, 12, 31, 23, 30), dt.datetime(2000, 1, 1))
    return write_shop_tables(
        output_dir,
        raw_transactions=history,
        transaction_batches=changes + rng.choices(changes, k=30),
        transaction_feed=messages + rng.choices(messages, k=20),
        report_requests=requests,
        lineitem=line_items,
        orders=[
            {
                "o_orderkey": n,
                "o_custkey": rng.choice((None, 1, 2)),
                "o_orderdate": order_dates[n % 3],
            }
            for n in range(20)
        ],
        part=[
            {"p_partkey": n, "p_retailprice": (None, 9.5, 40.0)[n % 3]}
            for n in range(7)
        ],
    )


def _make_dirty_sale(rng: random.Random) -> dict:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice((None, *edge_cases)) if rng.random() < 0.12 else value

    event_time = parse_utc("2023-10-28") + dt.timedelta(
        days=rng.choice((8, 8, rng.randrange(30), rng.randrange(45, 99))),
        minutes=rng.choice((0, 0, 30, 60, 270, 330, 1439)),
        microseconds=rng.choice((0, 0, 0, 1)),
    )
    # Multiples of 0.25 sum exactly in floating point in any order, so all engines agree on ties.
    revenue = rng.choice((5, 12.5, rng.randrange(1, 200) / 4))
    return {
        "transaction_id": maybe_corrupt(rng.randrange(1100)),
        "product_id": maybe_corrupt(
            rng.choice((1, rng.randrange(-3, 12), 2**40 + rng.randrange(4)))
        ),
        "customer_id": maybe_corrupt(rng.choice((1, rng.randrange(-2, 40), 2**63 - 1))),
        "revenue": maybe_corrupt(revenue, math.nan, 0.0, -0.0, -3, 900),
        "cost": maybe_corrupt(rng.randrange(80) / 4, math.nan, -2.0),
        "timestamp": maybe_corrupt(event_time, parse_utc("1969-12-31 23:59:59.5")),
        "date": maybe_corrupt(event_time.date().isoformat(), *EDGE_CASE_DATES),
    }
