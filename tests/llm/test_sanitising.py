"""Test PII detection against reference regexes, and redaction of terms that disclose an entity.

All addresses, numbers and names are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

from tallyhouse.llm import queries, sanitising
from tallyhouse.llm.entities import entity_kind_from_names
from tallyhouse.llm.sanitising import DisclosurePolicy, sanitise
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    read_sample_rows,
    create_documents_df,
)
from tests.shop import collect_records, values


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes_on_random_texts(spread):
    rng = random.Random(0)
    fragments = [
        "a",
        "_b",
        "@",
        "x.org",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "\n",
        "1.2.3.4",
        "0255",
        "256",
        "7",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0143", "a@b.c", "9" * 25]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)),
    ]
    result = collect_by_id(sanitise(documents(spread, texts)))
    for doc_id, text in enumerate(texts):
        spans = [(s["kind"], s["start"], s["end"]) for s in result[doc_id]["spans"]]
        assert sorted(s for s in spans if s[0] in REFERENCE_PII_RULES) == sorted(
            find_expected_pii_spans(text)
        )
        assert (result[doc_id]["text"] == text) == (not spans)


def test_sample_corpus_pii_report_matches_reference(spark, tables):
    report = collect_by_id(queries.personal_data(spark, tables("sf0.01")))
    for row in read_sample_rows(tables("sf0.01")):
        expected_spans, actual = find_expected_pii_spans(row["text"]), report.pop(
            row["doc_id"]
        )
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert (
            actual["base_sha256"]
            == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert all(
            actual[f"n_{kind}"] == sum(s[0] == kind for s in expected_spans)
            for kind in REFERENCE_PII_RULES
        )
        assert actual["spans"].startswith(serialised_spans) and bool(
            actual["spans"]
        ) == bool(expected_spans)
    assert not report


def test_disclosing_terms_are_generalised_or_removed(spark, monkeypatch):
    def assert_native_and_stage(df):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr(sanitising, "stage", assert_native_and_stage)
    texts = [
        "Write to Zorblat in 94107 at zorblat@example.com.",
        f"😀 zorblat@example.com is in 94107{' and' * 40} is ZORBLAT",
        "Once only: lone@example.com",
        *(
            f"Write to us at the office that is in 941{suffix} and ask"
            for suffix in range(20, 50)
        ),
    ]
    result = collect_by_id(assert_native_and_stage(sanitise(documents(spark, texts))))
    assert [result[doc_id]["text"] for doc_id in range(len(texts))] == [
        "Write to [REMOVED] in 941* at [EMAIL].",
        f"😀 [EMAIL] is in 941*{' and' * 40} is [REMOVED]",
        "Once only: [EMAIL]",
        *texts[3:],
    ]
    assert [tuple(span.values())[:3] for span in result[0]["spans"]] == [
        (9, 16, "removed"),
        (20, 25, "generalised"),
        (29, 48, "email"),
    ]


def test_disclosing_term_is_removed_at_any_distance_from_entity(spread):
    fillers = [" and" * length for length in (1, 50, 5000)]
    texts = [f"Zorblat{filler} desk@example.com" for filler in fillers] + [
        "and so on"
    ] * 30
    result = collect_by_id(sanitise(documents(spread, texts)))
    expected = [f"[REMOVED]{filler} [EMAIL]" for filler in fillers] + texts[3:]
    assert [result[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_disclosing_heading_is_removed_from_duplicate_long_email_lists(spark):
    filler = " and" * 50
    emails = [f"user{i}@example.com" for i in range(5000)]
    texts = [f"Zorblat{filler} {' '.join(emails)}"] * 2 + ["and so on"] * 30
    result = collect_by_id(sanitise(documents(spark, texts)))
    assert {result[0]["text"], result[1]["text"]} == {
        f"[REMOVED]{filler}{' [EMAIL]' * 5000}"
    }


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # The name occurs in 2 of 32 documents (4 bits); "clinic" occurs in 4, so it discloses 3 bits.
    texts = (
        ["the clinic of Dr. Quux"] * 2
        + ["the clinic of"] * 2
        + ["the cliff of dr"] * 28
    )
    docs_df = documents(spark, texts)
    entity_kinds = [entity_kind_from_names("doctor", ["dr. quux"])]
    for threshold, expected in (
        (0.74, "the cli* of [DOCTOR]"),
        (0.76, "the clinic of [DOCTOR]"),
    ):
        result = collect_by_id(
            sanitise(docs_df, entity_kinds, DisclosurePolicy(max_disclosure=threshold))
        )
        assert [result[0]["text"], result[2]["text"]] == [expected, "the clinic of"]


def test_handles_skewed_entity_with_many_cooccurring_terms(spark):
    text_expr = (
        "IF(id % 3 = 0, concat('code', id DIV 6, ' help@example.com'), 'code') AS text"
    )
    counts_df = (
        sanitise(spark.range(240_000).selectExpr(text_expr)).groupBy("text").count()
    )
    assert dict(values(counts_df)) == {"cod* [EMAIL]": 80_000, "code": 160_000}


def test_handles_long_repetitive_texts_and_email_lists(spark):
    emails = " and ".join(f"user{i}@example.com" for i in range(5000))
    texts = ["1 " * 100_000, "a" * 200_000 + "@", "1" * 200_000 + ".1"]
    texts += ["a@b" + ".c" * 50_000, emails]
    result = collect_by_id(sanitise(documents(spark, texts)))
    expected = [*texts[:3], "[EMAIL]", " and ".join(["[EMAIL]"] * 5000)]
    assert [result[doc_id]["text"] for doc_id in range(5)] == expected


def test_handles_overlapping_spans_nulls_duplicates_and_extra_columns(spark):
    rows = [(None, "4111111111111111@example.com!"), *[(1, "10.0.0.1")] * 2, (2, None)]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    sanitised_df = sanitise(docs_df).orderBy("doc_id")
    assert values(sanitised_df, "text") == [("[CARD]!",), ("[IP]",), ("[IP]",), (None,)]
    assert collect_records(sanitised_df.drop("text", "spans")) == collect_records(
        docs_df.drop("text", "spans")
    )
    assert sanitise(docs_df.limit(0)).count() == 0
