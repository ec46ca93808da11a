"""Tests for exact token counts, probability normalization and held-out gains over unigrams."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tallyhouse.llm.log_bilinear import build_context_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    documents,
    tokenize_lowercase,
    read_sample_rows,
    create_documents_df,
)
from tests.shop import collect_records

SMALL_TRAINING_PLAN = TrainingConfig(
    word_symbols=12, ending_symbols=4, common_words=15, epochs=2, rounds=1
)


def tokenize_with_end_marker(text: str | None) -> list[str | None]:
    return [*tokenize_lowercase(text), None]


def assert_matches_reference_counts(counts: Counter, row: dict, text: str | None):
    token_counts = [counts[t] for t in tokenize_with_end_marker(text)]
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (row["n_tokens"], row["n_known"]) == (
        len(token_counts),
        sum(map(bool, token_counts)),
    )
    assert row["base_score"] == pytest.approx(
        np.log10((np.array(token_counts) + 0.5) / smoothed_total).sum(), 1e-10
    )
    assert -math.inf < row["score"] < 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    rows = read_sample_rows(tables("sf0.01"))
    held_out_ids = {
        r["doc_id"] for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1
    }
    counts = Counter(
        t
        for r in rows
        if r["doc_id"] not in held_out_ids
        for t in tokenize_with_end_marker(r["text"])
    )
    scores = collect_by_id(queries.language_model_scores(spark, tables("sf0.01")))
    for row in rows:
        assert_matches_reference_counts(counts, scores[row["doc_id"]], row["text"])
    assert {row["train_tokens"] for row in scores.values()} == {counts.total()}
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out_ids
    gains = [
        (s["score"] - s["base_score"]) / s["n_tokens"]
        for s in map(scores.get, held_out_ids)
    ]
    assert np.mean(gains) > 0.2 and np.mean(np.array(gains) > 0) > 0.95


@pytest.fixture(scope="module")
def counting(spread):
    """Return cyclic counting texts, each ending in a rare word, and a model trained on them."""
    rng = random.Random(0)
    texts = [
        " ".join(f"n{(start + step) % 10}" for step in range(100))
        + f" rare{rng.randrange(40)}"
        for start in range(600)
    ]
    return texts, train_language_model(documents(spread, texts), SMALL_TRAINING_PLAN)


def test_word_order_affects_model_but_not_unigram_baseline(spread, counting):
    texts, model = counting
    reversed_text = " ".join(texts[0].split()[::-1])
    scores = collect_by_id(
        score_texts(documents(spread, [texts[0], reversed_text]), model)
    )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["perplexity"] < 2 and scores[1]["perplexity"] > 20


def test_next_token_probabilities_match_full_softmax(spread, counting):
    _, model = counting
    counts = dict(model.counts.collect())
    symbol_by_word = dict(
        zip(counts, model.symbols.of(pa.array(list(counts))), strict=True)
    )
    symbol_model = model.next_symbol

    def compute_next_token_probs(second_last: str, last: str) -> dict[str, float]:
        context_vector = (
            symbol_model.second_last[symbol_by_word[second_last]]
            + symbol_model.last[symbol_by_word[last]]
        )
        exp_logits = np.exp(symbol_model.targets @ context_vector + symbol_model.bias)
        prob_per_count = exp_logits / exp_logits.sum() / model.masses
        word_probs = {
            word: (count + 0.5) * prob_per_count[symbol_by_word[word]]
            for word, count in counts.items()
        }
        oov_prob = 0.5 * prob_per_count[-SMALL_TRAINING_PLAN.ending_symbols :].sum()
        assert sum(word_probs.values()) + oov_prob == pytest.approx(1)
        return word_probs

    padded_tokens = ["", "", "n3", "n4", "rare7", "n9", ""]
    trigrams = zip(padded_tokens, padded_tokens[1:], padded_tokens[2:])
    expected = sum(
        math.log10(compute_next_token_probs(a, b)[c]) for a, b, c in trigrams
    )
    result = score_texts(documents(spread, [" ".join(padded_tokens)]), model).first()
    assert result.score == pytest.approx(expected, rel=1e-5)


def test_context_windows_do_not_cross_document_boundaries():
    trigrams = build_context_windows(np.array([5, 6, 7]), np.array([2, 0, 1]))
    assert trigrams.tolist() == [
        [0, 0, 5],
        [0, 5, 6],
        [5, 6, 0],
        [0, 0, 0],
        [0, 0, 7],
        [0, 7, 0],
    ]


def test_handles_edge_cases_and_long_text(spark):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(20, "Twice twice")] * 2]
    rows += [(21, "y" * 500), (22, " ".join(f"w{n % 1000}" for n in range(600_000)))]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    counts = Counter(
        token for _, text in rows for token in tokenize_with_end_marker(text)
    )
    scores = collect_records(
        score_texts(docs, train_language_model(docs, SMALL_TRAINING_PLAN)).orderBy(
            "doc_id"
        )
    )
    for row, (_, text) in zip(scores, rows, strict=True):
        assert_matches_reference_counts(counts, row, text)


def test_trains_on_empty_corpus(spark):
    model = train_language_model(documents(spark, []), SMALL_TRAINING_PLAN)
    assert_matches_reference_counts(
        Counter(),
        collect_records(score_texts(documents(spark, ["a b"]), model))[0],
        "a b",
    )
    assert score_texts(documents(spark, []), model).count() == 0
