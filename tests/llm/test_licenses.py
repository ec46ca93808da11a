"""Tests that license detection ignores formatting and that pruning preserves Dice coefficients."""

from __future__ import annotations

import itertools
import random
import textwrap

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import COMMON_LICENSES, MIT_TEXT, LicenseTemplate
from tallyhouse.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    documents,
    generate_random_words,
    read_sample_rows,
    create_documents_df,
)
from tests.shop import values

LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def test_detects_license_notices_in_sample_corpus(spark, tables):
    findings = collect_by_id(queries.license_findings(spark, tables("sf0.01")))
    for row in read_sample_rows(tables("sf0.01")):
        finding = findings[row["doc_id"]]
        expected_licenses = [
            name for name, notice in LICENSE_NOTICES.items() if notice in row["text"]
        ]
        assert finding["licenses"] == ",".join(expected_licenses)
        if finding["license"]:
            assert (
                row["text"][finding["start"] : finding["end"]]
                == LICENSE_NOTICES[finding["license"]]
            )


def test_distinguishes_similar_templates_in_code_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(t.text.upper(), 40), " * ")
        for t in COMMON_LICENSES
    ]
    findings = collect_by_id(
        scan_licenses(documents(spark, [f"😀 İ /*\n{c}\n */ int x;" for c in comments]))
    )
    for doc_id, template in enumerate(COMMON_LICENSES):
        (match,) = findings[doc_id]["matches"]
        assert (match["license"], match["dice"], match["start"]) == (
            template.license,
            1,
            10,
        )


def test_matches_edited_but_not_truncated_license(spark):
    texts = [
        MIT_TEXT.replace("any person", "anyone").replace("merge, ", ""),
        MIT_TEXT[:250],
    ]
    findings = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [0.9 < match["dice"] < 1 for match in findings[0]["matches"]] == [True]
    assert findings[1]["matches"] == []


def test_best_score_matches_brute_force():
    def compute_dice(left: list[str], right: list[str]) -> float:
        a = set(itertools.pairwise(left))
        b = set(itertools.pairwise(right))
        return 2 * len(a & b) / (len(a) + len(b))

    rng = random.Random(0)
    tokenized_templates = [
        generate_random_words(rng, length, vocabulary=40) for length in (4, 9, 14, 25)
    ]
    matcher = LicenseMatcher(
        [LicenseTemplate(t[0], "", " ".join(t)) for t in tokenized_templates], 0.7
    )
    texts = []
    for _ in range(150):
        edits = (
            rng.choices([[w], [], [w, "x"]], [12, 1, 1])[0]
            for w in rng.choice(tokenized_templates)
        )
        edited_words = list(itertools.chain.from_iterable(edits))
        texts.append(
            generate_random_words(rng, 3, 40)
            + edited_words
            + generate_random_words(rng, 3, 40)
        )
    for text, matches in zip(
        texts, matcher.find(pa.array(map(" ".join, texts))), strict=True
    ):
        spans = itertools.combinations(range(len(text) + 1), 2)
        best_score = max(
            compute_dice(text[start:end], t)
            for start, end in spans
            for t in tokenized_templates
        )
        assert max((m[-1] for m in matches), default=0) == pytest.approx(
            best_score * (best_score >= 0.7)
        )


def test_handles_edge_cases_and_long_text(spark):
    long_text = f"{LICENSE_NOTICES['MIT']}. {'of the ' * 200_000}{'All rights reserved. ' * 2000}"
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, LICENSE_NOTICES["MIT"])] * 2]
    rows += [(8, "All rights"), (9, "reserved")]
    docs = add_conflicting_columns(create_documents_df(spark, [*rows, (10, long_text)]))
    match_counts = [
        len(matches) for (matches,) in values(scan_licenses(docs), "matches")
    ]
    assert match_counts == [0] * len(EDGE_CASE_TEXTS) + [1, 1, 0, 0, 2001]
    assert values(scan_licenses(documents(spark, [None]))) == [(0, [])]
    assert scan_licenses(docs.limit(0)).count() == 0
