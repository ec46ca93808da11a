"""Helpers for selecting daily runs from a table of change batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_run_dates(batches: DataFrame) -> list[dt.date]:
    """Return the distinct run dates in ascending order. Collects at most one row per day."""
    return sorted(
        row.run_date for row in batches.select("run_date").distinct().collect()
    )


def filter_by_run_date(batches: DataFrame, run_date: dt.date) -> DataFrame:
    """Return the rows for the given run date."""
    return batches.filter(col("run_date") == run_date)
