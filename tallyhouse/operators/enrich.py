"""Filter raw transactions to valid sales and add derived columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, current_date, explode, lit

from tallyhouse.functions import amounts
from tallyhouse.functions.days import format_local_date, parse_strict_date


def filter_valid_sales(transactions: DataFrame) -> DataFrame:
    """Keep rows with positive revenue, including losses, duplicates and nulls in other columns."""
    return transactions.filter(amounts.is_valid_sale())


def get_rejected_rows(transactions: DataFrame) -> DataFrame:
    """Return exactly the rows that ``filter_valid_sales`` drops, each with its ``reason``."""
    return transactions.withColumn("reason", amounts.rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def with_profit(sales: DataFrame) -> DataFrame:
    """Add ``profit``: revenue minus cost."""
    return sales.withColumn("profit", amounts.profit())


def with_margin(sales: DataFrame) -> DataFrame:
    """Add ``profit_margin``: profit as a fraction of revenue, without clamping."""
    return sales.withColumn("profit_margin", amounts.profit_margin())


def with_processing_date(
    sales: DataFrame, run_date: dt.date | Column | None = None
) -> DataFrame:
    """Add ``processing_date`` from ``run_date``, defaulting to the current date."""
    processing_date = current_date() if run_date is None else lit(run_date).cast("date")
    return sales.withColumn("processing_date", processing_date)


def enrich(
    transactions: DataFrame, run_date: dt.date | Column | None = None
) -> DataFrame:
    """Return valid sales with profit, margin and processing date. Supports streaming input."""
    return with_processing_date(
        with_margin(with_profit(filter_valid_sales(transactions))), run_date
    )


def with_local_date(transactions: DataFrame, time_zone: str) -> DataFrame:
    """Replace ``date`` with the timestamp's local date in ``time_zone``."""
    return transactions.withColumn("date", format_local_date("timestamp", time_zone))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``date`` string and add the parsed date as ``sale_day``.

    Parsing is slow, so apply this after a rollup by ``date`` where possible. The explode keeps
    the optimizer from copying the parse into a filter and pushing that below the aggregation.
    """
    return filter_not_null(
        df.withColumn("sale_day", explode(array(parse_strict_date("date")))), "sale_day"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this can be pushed down."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
