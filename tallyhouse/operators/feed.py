"""Strict validation of JSON sale messages, with built-in functions only.

Spark's JSON reader is lenient in two ways that would let invalid messages through: it cannot
distinguish ``19.99`` from ``"19.99"`` in a string field, and it ignores content after the first
value. To catch both, every string in the payload, including keys, is tagged with a leading ``$``,
and the payload is parsed inside an envelope that must end with an untagged sentinel key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.days import (
    MICROS_PER_SECOND,
    format_local_date,
    utc_hour_start,
)
from tallyhouse.schemas import TRANSACTION_COLUMNS

OK = "ok"
BAD_FIELD = "bad_field"
MALFORMED = "malformed"

# Possessive quantifiers and an optional closing quote keep matching linear on any payload.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TAGGED_TIMESTAMP = (
    r"\A\$\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_integer(token: Column) -> Column:
    return token.try_cast("long")


def _parse_amount(token: Column) -> Column:
    # The parser returns a number that overflows a double as a quoted, untagged Infinity.
    return btrim(token, lit('"')).try_cast("double").cast("float")


def _parse_timestamp(token: Column) -> Column:
    # Apply the UTC offset manually because Spark's parser only supports offsets up to 18 hours.
    is_utc = token.endswith("Z")
    local_time = substr(token, lit(2), length(token) - when(is_utc, 2).otherwise(7))
    sign = when(substring(token, -6, 1) == "-", -1).otherwise(1)
    minutes = 60 * substring(token, -5, 2).cast("long") + substring(token, -2, 2).cast(
        "long"
    )
    offset = when(is_utc, 0).otherwise(sign * minutes * 60 * MICROS_PER_SECOND)
    parsed_as_utc = concat(local_time, lit("Z")).try_cast("timestamp")
    return when(
        token.rlike(_TAGGED_TIMESTAMP),
        timestamp_micros(unix_micros(parsed_as_utc) - offset),
    )


_FIELD_PARSERS = {
    "transaction_id": _parse_integer,
    "product_id": _parse_integer,
    "customer_id": _parse_integer,
    "revenue": _parse_amount,
    "cost": _parse_amount,
    "timestamp": _parse_timestamp,
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each ``payload`` and add ``status``, ``reason`` and the seven transaction columns.

    A message is ``malformed`` unless it is exactly one standard JSON object, and ``bad_field`` if
    a known field is neither null nor valid for its type. Keys are case-sensitive, unknown keys are
    ignored, and duplicate keys use the last value. Only ``ok`` rows have typed values, and only
    rejected rows keep their payload. Supports streaming input.
    """
    tagged = regexp_replace("payload", _JSON_STRING, r'"\$$1')
    envelope = concat(lit('{"items":['), tagged, lit(',{"end":"x"}]}'))
    fields_ddl = ", ".join(f"`${name}`: string" for name in _FIELD_PARSERS)
    schema = f"items array<struct<{fields_ddl}, end: string>>, unparsed string"
    is_well_formed = expr(
        "parsed.unparsed IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).end = 'x'"
    )
    tokens = {name: col("tokens")[f"${name}"] for name in _FIELD_PARSERS}
    typed = (
        messages.withColumn("parsed", from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .withColumn("tokens", when(is_well_formed, get("parsed.items", 0)))
        .withColumns(
            {name: parse(tokens[name]) for name, parse in _FIELD_PARSERS.items()}
        )
    )

    bad_fields = [
        when(tokens[n].isNotNull() & col(n).isNull(), n) for n in _FIELD_PARSERS
    ]
    status = (
        when(col("tokens").isNull(), MALFORMED)
        .when(col("bad_fields") != "", BAD_FIELD)
        .otherwise(OK)
    )
    reason = when(status == MALFORMED, "not one JSON object").when(
        status == BAD_FIELD, concat(lit("wrong type or value in "), "bad_fields")
    )
    values = {name: when(status == OK, col(name)) for name in _FIELD_PARSERS}
    return (
        typed.withColumn("bad_fields", concat_ws(", ", *bad_fields))
        .withColumns({"status": status, "reason": reason, **values})
        .withColumn("payload", when(col("status") != OK, col("payload")))
        .withColumn("date", format_local_date("timestamp"))
        .select(*messages.columns, "status", "reason", *TRANSACTION_COLUMNS)
    )


def get_accepted_transactions(validated: DataFrame) -> DataFrame:
    """Return the ``ok`` messages as a transaction table."""
    return validated.filter(col("status") == OK).select(*TRANSACTION_COLUMNS)


def get_quarantined_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns needed to repair and replay them."""
    return validated.filter(col("status") != OK).select(
        "message_id", "received_at", "payload", "status", "reason"
    )


def count_hourly_outcomes(validated: DataFrame) -> DataFrame:
    """Count messages by status for each UTC hour of ``received_at``."""
    statuses = {
        "accepted_count": OK,
        "bad_field_count": BAD_FIELD,
        "malformed_count": MALFORMED,
    }
    return validated.groupBy(utc_hour_start("received_at").alias("hour_start")).agg(
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        )
    )
