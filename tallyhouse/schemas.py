"""Schemas for the warehouse's input and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


TRANSACTIONS = StructType(
    _build_fields(
        transaction_id=LongType(),
        product_id=LongType(),
        customer_id=LongType(),
        revenue=FloatType(),
        cost=FloatType(),
        timestamp=TimestampType(),
        date=StringType(),
    )
)
TRANSACTION_COLUMNS = tuple(TRANSACTIONS.names)

VERSIONED_TRANSACTIONS = StructType(
    TRANSACTIONS.fields + _build_fields(change_id=LongType())
)

CHANGE_BATCHES = StructType(
    _build_fields(change_id=LongType(), run_date=DateType()) + TRANSACTIONS.fields
)

ENRICHED_SALES = StructType(
    TRANSACTIONS.fields
    + _build_fields(
        profit=FloatType(), profit_margin=DoubleType(), processing_date=DateType()
    )
)

DAILY_METRICS = StructType(
    _build_fields(
        date=StringType(),
        total_revenue=DoubleType(),
        total_profit=DoubleType(),
        avg_profit_margin=DoubleType(),
        transaction_count=LongType(),
        unique_products=LongType(),
        unique_customers=LongType(),
    )
)

PRODUCT_METRICS = StructType(
    _build_fields(
        product_id=LongType(),
        total_revenue=DoubleType(),
        total_profit=DoubleType(),
        transaction_count=LongType(),
        avg_profit_margin=DoubleType(),
    )
)

FEED_MESSAGES = StructType(
    _build_fields(
        message_id=LongType(), received_at=TimestampType(), payload=StringType()
    )
)

REPORT_REQUESTS = StructType(
    _build_fields(
        request_id=LongType(),
        requested_at=TimestampType(),
        report=StringType(),
        day_count=IntegerType(),
        min_revenue=DoubleType(),
        top_n=IntegerType(),
    )
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema`` exactly.

    Raises ``MissingColumnsError`` if a column is missing. Reading Parquet with an explicit schema,
    or using ``DataFrame.to``, would fill it with nulls instead and make malformed input look like
    a day without sales.
    """
    existing_columns = set(df.columns)
    missing_columns = [name for name in schema.names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )
