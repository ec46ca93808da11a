"""Tests for feed message validation against a pure-Python reference implementation."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.feed import validate_messages
from tallyhouse.operators.rollups import daily_metrics
from tallyhouse.plans.intake import ingest_feed
from tallyhouse.queries.loading import feed_daily_metrics, ingest_transaction_feed
from tallyhouse.queries.streams import stream_feed_validation
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallyhouse.sources.parquet import read_table
from tests.compare import assert_same_rows
from tests.shop import table, parse_utc, values

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
    re.ASCII,
)
NULL_TRANSACTION = (None,) * len(TRANSACTION_COLUMNS)

# All payloads are synthetic, including the invalid ones.
EXPECTED_STATUSES = {
    "{}": "ok",
    ' \t{ "revenue" : 0 ,\n"cost":-1.5e0 }\r\n': "ok",
    '{"Cost": "n/a", "$cost": "n/a", "end": "x", "unparsed": 1}': "ok",
    '{"shipping": {"cost": "free", "cost": 2}, "cost": 3}': "ok",
    '{"cost": "n/a", "cost": 3}': "ok",
    '{"cost": [{"a": 1, "a": 2}], "cost": null}': "ok",
    '{"\\u0063ost": 3, "note": "a \\"cost\\": \\\\"}': "ok",
    '{"transaction_id": -9223372036854775808, "product_id": -0}': "ok",
    '{"revenue": 1e999, "cost": -123456789012345678901234567890}': "ok",
    '{"timestamp": "2024-02-29T23:59:59.000001-23:59"}': "ok",
    '{"timestamp": "1969-12-31T23:59:59.5Z"}': "ok",
    '{"note": "' + '🎁\\"' * 50_000 + '"}': "ok",
    '{"deep": ' + "[" * 1500 + "]" * 1500 + "}": "ok",
    '{"cost": 3, "cost": "3"}': "bad_field",
    '{"cost": {"a": 1, "a": 2}}': "bad_field",
    '{"revenue": "NaN"}': "bad_field",
    '{"revenue": "Infinity"}': "bad_field",
    '{"revenue": true}': "bad_field",
    '{"revenue": [1]}': "bad_field",
    '{"customer_id": ""}': "bad_field",
    '{"customer_id": 3.0}': "bad_field",
    '{"customer_id": 1e2}': "bad_field",
    '{"product_id": 9223372036854775808}': "bad_field",
    '{"timestamp": 1707480000}': "bad_field",
    '{"timestamp": "2023-02-29T00:00:00Z"}': "bad_field",
    '{"timestamp": "2024-02-10T24:00:00Z"}': "bad_field",
    '{"timestamp": "2024-02-10T23:59:60Z"}': "bad_field",
    '{"timestamp": "2024-02-10T10:00:00"}': "bad_field",
    '{"timestamp": "2024-02-10 10:00:00Z"}': "bad_field",
    '{"timestamp": "2024-02-10T10:00:00Z\\n"}': "bad_field",
    '{"timestamp": "2024-02-10T10:00:00.1234567Z"}': "bad_field",
    None: "malformed",
    "": "malformed",
    " ": "malformed",
    "null": "malformed",
    '""': "malformed",
    "404": "malformed",
    "[]": "malformed",
    "[{}]": "malformed",
    "{} x": "malformed",
    "{}{}": "malformed",
    "{},{}": "malformed",
    '{},{"end":"x"}]}': "malformed",
    '{}],"more":[{}': "malformed",
    "{'cost': 1}": "malformed",
    '{"cost": NaN}': "malformed",
    '{"cost": 01}': "malformed",
    '{"cost": 1,}': "malformed",
    '{"cost": 1 /* ! */}': "malformed",
    '{"note": "a\tb"}': "malformed",
    '{"timestamp": "\\q"}': "malformed",
    '{"note": "' + '\\"' * 50_000: "malformed",
    "\ufeff{}": "malformed",
}


def parse_message(payload: str | None) -> tuple:
    """Parse a payload and return its validation status and the seven transaction values."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "malformed", *NULL_TRANSACTION
    try:
        fields = [
            parse_field(name, message.get(name)) for name in TRANSACTION_COLUMNS[:-1]
        ]
    except ValueError:
        return "bad_field", *NULL_TRANSACTION
    return "ok", *fields, fields[-1] and fields[-1].date().isoformat()


def parse_field(name: str, value):
    if (
        value is None
        or name.endswith("_id")
        and type(value) is int
        and -(2**63) <= value < 2**63
    ):
        return value
    if name in ("revenue", "cost") and type(value) in (int, float):
        with np.errstate(over="ignore"):
            return float(np.float32(float(value)))
    if (
        name == "timestamp"
        and isinstance(value, str)
        and TIMESTAMP_PATTERN.fullmatch(value)
    ):
        return dt.datetime.fromisoformat(value).astimezone(dt.UTC)
    raise ValueError(name)


def feed(spark, payloads):
    rows = (
        {
            "message_id": message_id,
            "received_at": parse_utc("2024-02-08"),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    )
    return table(spark, rows, "transaction_feed")


def validate_payloads(spark, payloads) -> list[tuple]:
    validated_df = validate_messages(feed(spark, payloads).repartition(2)).orderBy(
        "message_id"
    )
    return values(validated_df, "status", *TRANSACTION_COLUMNS)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_payloads_match_reference(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    for (payload, status), row in zip(
        EXPECTED_STATUSES.items(),
        validate_payloads(session, EXPECTED_STATUSES),
        strict=True,
    ):
        assert row[0] == status, payload and payload[:80]
        assert row == parse_message(payload), payload and payload[:80]


def test_fuzzed_payloads_match_reference(spark):
    rng = random.Random(1)
    # Synthetic valid message that is randomly mutated below.
    valid_payload = (
        '{"transaction_id":7,"note":"a\\"b\\\\","revenue":12.5,"box":{"cost":[true,null]},'
        '"cost":3,"timestamp":"2024-02-10T15:21:38.4+05:30"}'
    )
    payloads = []
    for _ in range(20_000):
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],:.-+e1 $'])
                + text[pos + rng.randrange(3) :]
            )
        payloads.append(text)
    for payload, row in zip(payloads, validate_payloads(spark, payloads), strict=True):
        assert row == parse_message(payload), payload


def test_ingest_deduplicates_messages_and_is_idempotent(spark, tmp_path):
    messages_df = feed(
        spark, ['{"revenue": 5}', '{"revenue": 5}', '{"cost": "x"}', "{"]
    )
    paths = str(tmp_path / "transactions"), str(tmp_path / "quarantine")
    for _ in range(2):
        ingest_feed(messages_df.union(messages_df), *paths)
    accepted_df, quarantined_df = (read_table(spark, path) for path in paths)
    assert (accepted_df.schema, values(accepted_df, "revenue")) == (
        TRANSACTIONS,
        [(5,), (5,)],
    )
    assert sorted(values(quarantined_df, "message_id", "payload", "reason")) == [
        (2, '{"cost": "x"}', "wrong type or value in cost"),
        (3, "{", "not one JSON object"),
    ]


@pytest.mark.parametrize("which", ["sample", "odd", "empty"])
def test_batch_and_stream_match_reference(spread, tables, odd_shop, empty_shop, which):
    data_dir = {"sample": tables("sf0.01"), "odd": odd_shop, "empty": empty_shop}[which]
    messages = pq.read_table(f"{data_dir}/transaction_feed.parquet").to_pylist()
    received_at_by_id = {row["message_id"]: row["received_at"] for row in messages}
    expected = {row["message_id"]: parse_message(row["payload"]) for row in messages}

    ingested_rows = values(
        ingest_transaction_feed(spread, data_dir).orderBy("message_id")
    )
    assert ingested_rows == [
        (message_id, *expected[message_id]) for message_id in sorted(expected)
    ]

    parsed_rows = [
        dict(zip(TRANSACTION_COLUMNS, row[1:], strict=True))
        for row in expected.values()
    ]
    assert_same_rows(
        feed_daily_metrics(spread, data_dir),
        daily_metrics(enrich(table(spread, parsed_rows))),
    )

    counts = Counter(
        (
            received_at.replace(minute=0, second=0, microsecond=0),
            expected[message_id][0],
        )
        for message_id, received_at in received_at_by_id.items()
    )
    assert sorted(values(stream_feed_validation(spread, data_dir))) == [
        (hour, counts[hour, "ok"], counts[hour, "bad_field"], counts[hour, "malformed"])
        for hour in sorted({hour for hour, _ in counts})
    ]
