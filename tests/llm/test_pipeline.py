"""End-to-end tests that each pipeline stage feeds the next. All test documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import add_conflicting_columns, generate_random_words
from tests.shop import collect_records

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_filters_deduplicates_masks_mixes_and_packs_documents(spark):
    rng = random.Random(0)
    clean_texts = [
        " the ".join(generate_random_words(rng, 100, vocabulary=9999))
        for _ in range(16)
    ]
    texts = [*clean_texts[:15], f"{clean_texts[15]} someone@example.com"]
    texts += [clean_texts[0], f"{clean_texts[1]} again", "too short", "### " * 99, None]
    rows = [
        (doc_id, text, None, "rare" if doc_id < 2 else None, text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = source_df = add_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = stage(apply_stage(spark, docs, ""))
        stage_outputs.append(collect_records(docs.orderBy("doc_id")))

    filtered, deduplicated, masked, mixed, packed = stage_outputs
    assert [row["doc_id"] for row in filtered] == list(range(18))
    assert deduplicated == filtered[:16]
    masked_text = f"{clean_texts[15]} [EMAIL]"
    assert masked == [
        *deduplicated[:15],
        deduplicated[15] | {"text": masked_text, "n_chars": len(masked_text)},
    ]
    repeat_counts = Counter(row["doc_id"] for row in mixed)
    assert (repeat_counts[0], repeat_counts[1], repeat_counts.total()) == (3, 3, 16)
    assert all(row in masked for row in mixed)
    assert (
        Counter(chunk["doc_id"] for chunk in packed if chunk["piece"] == 0)
        == repeat_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_literal_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} < set(
        packed.columns
    )
