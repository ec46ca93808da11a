"""Helpers for running queries in Spark and DuckDB and comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def started(
    queries: Iterable[Callable], spark: SparkSession, data_dir: str
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Submit queries to a thread pool and yield a function that waits for a query's result.

    The queries run concurrently because each one uses few resources.
    """
    pool = ThreadPoolExecutor(6)
    futures = {
        q: pool.submit(lambda q=q: q(spark, data_dir).toArrow()) for q in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            tolerance = 1e-9 if pa.types.is_float64(actual_col.type) else 0
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance / 1000,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatch_index = next(
                i for i, (left, right) in enumerate(pairs) if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
