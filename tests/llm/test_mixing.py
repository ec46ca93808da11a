"""Tests that mixes meet targets, interleave sources evenly and do not depend on partitioning."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import apply_mix, plan_mix, count_sampled_words
from tallyhouse.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    add_conflicting_columns,
    read_sample_rows,
    words,
)
from tests.shop import collect_records, values


def create_corpus(spark, rows):
    """Create a documents DataFrame from ``(doc_id, source, word_count)`` tuples."""
    texts = [(doc_id, source, size and "word " * size) for doc_id, source, size in rows]
    return create_literal_df(spark, texts, "doc_id bigint, source string, text string")


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped_sources: set = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        words_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        sources_over_cap = {
            source
            for source in sizes
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        if sources_over_cap <= capped_sources:
            return {
                s: (
                    3 * sizes[s]
                    if s in capped_sources
                    else weights[s] * words_per_weight
                )
                for s in sizes
            }
        capped_sources |= sources_over_cap


def assert_meets_targets(report: dict[int, dict], rows: list[tuple]):
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, source, size in rows:
        sizes[source] += size or 0
        sampled_counts[source] += report[doc_id]["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle((5, 2, 1))))
    )
    assert len(report) == len(rows)
    for doc_id, source, size in rows:
        row = report[doc_id]
        assert (row["size"], row["source_size"]) == (size or 0, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert abs(sampled_counts[source] - targets[source]) <= 0.5001


def test_sample_corpus_mix_meets_targets(spark, tables):
    sample = read_sample_rows(tables("sf0.01"))
    rows = [(row["doc_id"], row["source"], len(words(row["text"]))) for row in sample]
    assert_meets_targets(
        collect_by_id(queries.source_mix(spark, tables("sf0.01"))), rows
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spread):
    sizes = {"A": 10, "B": 7000, "a": 50_000, "￿": None, "😀": 9000, "": 3000, None: 40}
    rows = [
        (doc_id, *source_and_size)
        for doc_id, source_and_size in enumerate(sizes.items())
    ]
    assert_meets_targets(
        collect_by_id(
            count_sampled_words(plan_mix(create_corpus(spread, rows), (5, 2, 1)))
        ),
        rows,
    )


def test_blocks_are_full_evenly_interleaved_and_deterministic(spark, spread):
    rng = random.Random(0)
    rows = [(doc_id, rng.choice("aabc"), rng.randint(1, 60)) for doc_id in range(600)]
    weights = {"a": 5, "b": 4, "c": 1}
    chunks = plan_mix(
        create_corpus(spark, rows), weights, block_words=16
    ).pieces.toArrow()
    assert_same_rows(
        chunks,
        plan_mix(create_corpus(spread, rows[::-1]), weights, block_words=16).pieces,
    )

    slots, usage_counts = defaultdict(list), Counter()
    for chunk in chunks.sort_by("offset").to_pylist():
        assert chunk["offset"] == sum(
            previous["length"] for previous in slots[chunk["slot"]]
        )
        assert chunk["start"] + chunk["length"] <= rows[chunk["doc_id"]][2]
        slots[chunk["slot"]].append(chunk)
        positions = range(chunk["start"], chunk["start"] + chunk["length"])
        usage_counts.update(
            (chunk["doc_id"], chunk["epoch"], position) for position in positions
        )
    assert set(usage_counts.values()) == {1}
    assert (
        sum(sum(chunk["length"] for chunk in slot) != 16 for slot in slots.values())
        <= 3
    )

    block_counts = Counter()
    for slot in range(len(slots)):
        (source,) = {chunk["source"] for chunk in slots[slot]}
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - (slot + 1) * weight / 10) < 4
            for s, weight in weights.items()
        )


def test_resampling_repeats_and_drops_documents_and_preserves_columns(spark):
    rows = [
        (None, None, 5),
        (1, "twice", 5),
        (1, "twice", 5),
        (2, "twice", None),
        (3, "out", 15),
    ]
    docs = add_conflicting_columns(create_corpus(spark, rows))
    mixed_df = apply_mix(docs, plan_mix(docs, {None: 1, "twice": 2}))
    assert (
        collect_records(mixed_df.orderBy("doc_id"))
        == collect_records(docs)[:1] * 2 + collect_records(docs)[1:2] * 4
    )


def test_orders_document_copies_by_first_slot(spread):
    rows = [(doc_id, "ab"[doc_id >= 20], 6) for doc_id in range(100)]
    docs = create_corpus(spread, rows)
    mix = plan_mix(docs, {"a": 1, "b": 1}, block_words=16)
    expected_order = dict.fromkeys(
        values(mix.pieces.orderBy("slot", "offset"), "doc_id", "epoch")
    )
    assert values(apply_mix(docs, mix), "doc_id") == [
        (doc_id,) for doc_id, _ in expected_order
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(create_corpus(spark, rows), [1])
    assert values(count_sampled_words(mix), "target", "taken") == [(0, 0)] * len(rows)
