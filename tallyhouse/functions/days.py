"""Date expressions over timestamps and date strings, all independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
UNKNOWN_DAY = "unknown"
UNDATED = "undated"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_day_start(day: dt.date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(3_600)))


def format_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd`` in ``time_zone``, accounting for daylight saving."""
    if time_zone != "UTC":
        timestamp = from_utc_timestamp(timestamp, time_zone)
    return utc_day(timestamp).cast("string")


def parse_strict_date(date_col: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null for anything else.

    A plain cast would also accept padded strings, ``2024-1-5`` and ``2024``.
    """
    column = col(date_col)
    return when(column.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), column.try_cast("date"))


def day_folder(date_col: str) -> Column:
    """Return a path-safe partition value: the date string if valid, otherwise ``unknown``."""
    return when(parse_strict_date(date_col).isNotNull(), col(date_col)).otherwise(
        UNKNOWN_DAY
    )


def unique_date_partition_value(date_col: str) -> Column:
    """Return a distinct, path-safe partition value for each date string.

    Valid dates are unchanged, other strings are hashed and null becomes ``undated``.
    """
    digest = concat(lit("text-"), substring(sha2(date_col, 256), 1, 32))
    return coalesce(
        when(parse_strict_date(date_col).isNotNull(), col(date_col)),
        digest,
        lit(UNDATED),
    )


def period_structs(date_col: str, grains: Sequence[str]) -> list[Column]:
    """Build one (``grain``, ``period_start``) struct per grain for the period containing the date.

    Supported grains are ``day``, ``week`` (starting Monday), ``month`` and ``all`` (null start).
    """
    period_starts = {
        "day": col(date_col),
        "week": trunc(date_col, "week"),
        "month": trunc(date_col, "month"),
        "all": lit(None).cast("date"),
    }
    return [
        struct(lit(grain).alias("grain"), period_starts[grain].alias("period_start"))
        for grain in grains
    ]
