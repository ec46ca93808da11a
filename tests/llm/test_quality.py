"""Test quality counts against a Python reference and check that each rule flags its target text."""

from __future__ import annotations

import random
from collections import Counter

from tallyhouse.llm import queries
from tallyhouse.llm.quality import Rule, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    generate_random_words,
    read_sample_rows,
    create_documents_df,
    words,
)
from tests.shop import collect_records, values

CLEAN_WORDS = [word for i in range(40) for word in ("the", f"thing{i}")]


def compute_reference_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\n \nx\n \nx\r\nx",
        "<#> " * 9,
    ]
    texts += ["".join(rng.choices("ab  \n", k=60)) for _ in range(50)]
    texts += [
        " ".join(generate_random_words(rng, 300_000, vocabulary=200)),
        "spam " * 100_000,
    ]
    results = collect_by_id(evaluate_quality(documents(spark, texts)).drop("text"))
    for doc_id, text in enumerate(texts):
        assert (
            compute_reference_counts(text).items() <= results[doc_id]["counts"].items()
        )


def test_sample_corpus_verdicts_match_labels(spark, tables):
    verdicts = collect_by_id(queries.quality_verdicts(spark, tables("sf0.01")))
    for row in read_sample_rows(tables("sf0.01")):
        counts = compute_reference_counts(row["text"])
        verdict = verdicts[row["doc_id"]]
        assert counts.items() <= verdict.items()
        too_repetitive = 2 * counts["n_repeat_words"] > counts["n_words"]
        assert verdict["base_failed"] == (counts["n_words"] < 50 or too_repetitive)
    for label in read_sample_rows(tables("sf0.01"), "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])


def test_each_rule_flags_violations_and_boundary_values_pass(spark):
    lines = [" ".join(CLEAN_WORDS[start : start + 20]) for start in range(0, 80, 20)]
    expected_failures = {
        " ".join(CLEAN_WORDS[:50]): [],
        " ".join(CLEAN_WORDS[:60] + CLEAN_WORDS[:20]): [],
        " ".join(CLEAN_WORDS[:49]): ["too_short"],
        " ".join(CLEAN_WORDS[:60] + CLEAN_WORDS[:21]): ["repeated_phrases"],
        " ".join([*CLEAN_WORDS, "x" * 900]): ["word_length"],
        " ".join([*CLEAN_WORDS, "a#########"]): ["symbols"],
        " ".join([*CLEAN_WORDS, *map(str, range(1000, 1030))]): ["letterless_words"],
        " ".join(CLEAN_WORDS).upper(): ["shouting"],
        " ".join(CLEAN_WORDS).replace("the", "thy"): ["few_stop_words"],
        "\n".join([" ".join(CLEAN_WORDS), *["menu"] * 3]): ["repeated_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["cut_off_lines"],
    }
    evaluated_df = evaluate_quality(documents(spark, expected_failures))
    assert dict(values(evaluated_df, "text", "failed_rules")) == expected_failures
    assert all(
        kept == (not failed_rules)
        for kept, failed_rules in values(evaluated_df, "kept", "failed_rules")
    )


def test_filter_accepts_custom_rules(spark):
    docs_df = documents(spark, ["one two", "one two three", None])
    filtered_df = drop_low_quality(docs_df, [Rule("long", "n_words", most=2)])
    assert values(filtered_df, "doc_id") == [(0,), (2,)]
    assert drop_low_quality(docs_df, []).count() == 3


def test_handles_nulls_duplicates_and_extra_columns(spark):
    clean_text = " ".join(CLEAN_WORDS)
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]
        )
    )
    assert collect_records(drop_low_quality(docs_df)) == collect_records(docs_df)[:3]
    assert values(evaluate_quality(docs_df), "kept") == [
        (True,),
        (True,),
        (True,),
        (False,),
    ]
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_filter_computes_counts_once_without_python_udfs_or_shuffle(spark, tables):
    docs_df = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    plan = get_physical_plan(drop_low_quality(docs_df))
    assert plan.count("n_symbols, ") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
