"""Tests for forward-backward, held-out language identification and code-switching detection."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.crf import forward_backward
from tallyhouse.llm.language_id import identify_languages, train_language_identifier
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    documents,
    read_sample_rows,
    create_documents_df,
    words,
)
from tests.shop import values

LABELLED_SCHEMA = "lang string, text string"


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(potentials)
    expected_transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        path_weights = potentials[positions, paths].prod(axis=1)
        path_weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(
            paths, path_weights / np.sum(path_weights), strict=True
        ):
            expected_marginals[positions, path] += probability
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = forward_backward(
        potentials, transitions, lengths
    )
    np.testing.assert_allclose(actual_marginals, expected_marginals)
    np.testing.assert_allclose(actual_transition_counts, expected_transition_counts)


def test_predicts_language_of_held_out_documents(spark, tables):
    predictions = collect_by_id(queries.predicted_languages(spark, tables("sf0.01")))
    is_correct = []
    for row in read_sample_rows(tables("sf0.01")):
        prediction = predictions[row["doc_id"]]
        assert prediction["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        )
        assert 0 <= prediction["score"] <= 1
        is_correct += [prediction["lang_pred"] == row["lang"]] * prediction["held_out"]
    assert np.mean(is_correct) >= 0.99


@pytest.fixture(scope="module")
def identifier(spark, tables):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    return train_language_identifier(
        add_conflicting_columns(docs.filter("doc_id < 500"))
    )


def test_labels_words_in_code_switched_text(spark, tables, identifier):
    rng = random.Random(0)
    held_out_rows = [
        row for row in read_sample_rows(tables("sf0.01")) if row["doc_id"] >= 500
    ]
    mixed_docs = [
        [
            (word, r["lang"])
            for r in rng.sample(held_out_rows, 4)
            for word in words(r["text"])[-12:]
        ]
        for _ in range(100)
    ]
    texts = [
        " ".join(word for word, _ in labelled_words) for labelled_words in mixed_docs
    ]
    predictions = collect_by_id(identify_languages(documents(spark, texts), identifier))
    is_correct = []
    for doc_id, labelled_words in enumerate(mixed_docs):
        labels = []
        for span in predictions[doc_id]["spans"]:
            assert span["first_word"] == len(labels)
            labels += [span["lang"]] * span["n_words"]
        is_correct += [
            label == lang
            for label, (_, lang) in zip(labels, labelled_words, strict=True)
        ]
    assert np.mean(is_correct) >= 0.93
    transitions = identifier.field.transitions
    assert transitions.argmax(axis=1).tolist() == list(range(len(transitions)))


def test_handles_edge_cases_and_long_text(spark, identifier):
    long_text = "the of and " * 100 + "der die und " * 20_000
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "der und")] * 2, (9, long_text)]
    docs = add_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "lang", lit("fr")
    )
    predictions = values(
        identify_languages(docs, identifier), "lang_pred", "score", "spans"
    )
    assert [i for i, row in enumerate(predictions) if row == ("und", 0, [])] == [
        0,
        1,
        2,
        6,
    ]
    assert [row[0] for row in predictions[-3:]] == ["de"] * 3
    assert [tuple(span.values()) for span in predictions[-1][2]] == [
        ("en", 0, 300),
        ("de", 300, 60_000),
    ]
    assert values(identify_languages(documents(spark, [None]), identifier)) == [
        (0, "und", 0, [])
    ]
    assert identify_languages(docs.limit(0), identifier).count() == 0


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], "und"),
        ([(None, "word"), ("en", None), ("de", "123")], "und"),
        ([("zh", "中文" * 500)], "zh"),
    ],
)
def test_trains_on_empty_or_minimal_data(spark, labelled, expected):
    identifier = train_language_identifier(
        create_literal_df(spark, labelled, LABELLED_SCHEMA)
    )
    assert (
        identify_languages(documents(spark, ["word"]), identifier).first().lang_pred
        == expected
    )


def test_identifies_languages_written_without_spaces(spark):
    rng = random.Random(0)
    scripts = {
        "ja": "あいうえおかきくけこ",
        "zh": "的一是不了人我在有他",
        "en": "the and of ",
    }
    texts = [
        (lang, "".join(rng.choices(alphabet, k=400)))
        for lang, alphabet in [*scripts.items()] * 9
    ]
    identifier = train_language_identifier(
        create_literal_df(spark, texts[3:], LABELLED_SCHEMA)
    )
    predictions = identify_languages(
        documents(spark, [text for _, text in texts[:3]]), identifier
    )
    assert values(predictions, "lang_pred") == [(lang,) for lang in scripts]
