"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) labels each word using its affixes, character n-grams, per-language
lexicons and neighbouring words. Labels are only available per document, so training sequences are
built by concatenating passages from different documents; the CRF learns its transitions from these
synthetic switches. Inference is a single pass with no shuffle and uses only the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.crf import WordCrf, fit_crf, has_letter
from tallyhouse.llm.words import (
    Words,
    merge_counts,
    split_words,
    iter_text_chunks,
    word_counts,
)
from tallyhouse.operators.ordering import get_top_n_per_group
from tallyhouse.sources.scratch import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PASSAGE_WORDS = 40
_PASSAGES_PER_CHAIN = 3
_MAX_WORD_LENGTH = 100
_CHUNK_BYTES_TIMES_LABELS = 10 << 20
_RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double,"
    " spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


class LanguageIdentifier(NamedTuple):
    """A trained CRF (``field``) and its language labels, sorted by code point."""

    languages: Sequence[str]
    field: WordCrf


def train_language_identifier(
    docs: DataFrame,
    max_passages: int = 2400,
    min_lexicon_frequency: float = 1e-4,
    steps: int = 40,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a non-null ``lang`` and a letter in ``text``.

    Each language's lexicon is built from all of its training rows and contains the words with a
    relative frequency of at least ``min_lexicon_frequency``. The CRF is fitted on the driver using
    a bounded sample: at most ``max_passages`` random passages of up to 40 words, split evenly
    across languages. If there are no labelled rows, the only language is ``und``.
    """
    labelled_df = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts) or [UNDETERMINED]

    frequent_words = _build_lexicons(labelled_df, min_lexicon_frequency)
    lexicons = [
        frequent_words.filter(pc.field("lang") == lang)["word"].combine_chunks()
        for lang in languages
    ]
    passages = _sample_passages(
        labelled_df, doc_counts, max_passages // len(languages), seed
    )
    words, labels = _build_code_switched_chains(passages, languages, seed)
    return LanguageIdentifier(languages, fit_crf(words, labels, lexicons, steps))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, the dominant language ``lang_pred``, ``score`` and ``spans`` for each row.

    The score is the expected fraction of words in the dominant language, counting only words that
    contain a letter. Ties are broken by language order. A span is a run of words with the same most
    likely ``lang``, described by its zero-based ``first_word`` index and its length ``n_words``.

    Null texts and texts without letters get ``und``, a score of 0 and no spans. Each text is
    labelled as a single sequence regardless of length. Rows with null or duplicate ids are kept,
    other columns are ignored, and empty input produces empty output.
    """
    label_names = pa.array([*identifier.languages, UNDETERMINED])
    crf = identifier.field

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(
            batches, _CHUNK_BYTES_TIMES_LABELS // len(label_names)
        ):
            words = split_words(pc.utf8_lower(chunk["text"]))
            marginals = crf.marginals(words)
            letter_mask = has_letter(words.distinct)[words.codes]
            expected_counts = [
                np.bincount(words.text_of, probs * letter_mask, len(chunk))
                for probs in marginals.T
            ]
            n_scored_words = np.bincount(
                words.text_of[letter_mask], minlength=len(chunk)
            )
            predictions = np.where(
                n_scored_words > 0,
                np.argmax(expected_counts, axis=0),
                len(label_names) - 1,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": label_names.take(predictions),
                    "score": np.minimum(
                        np.max(expected_counts, axis=0) / np.maximum(n_scored_words, 1),
                        1,
                    ),
                    "spans": _build_language_spans(
                        words, marginals.argmax(axis=1), n_scored_words > 0, label_names
                    ),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(predict_partition, _RESULT_SCHEMA)


def _build_language_spans(
    words: Words, labels: np.ndarray, has_language: np.ndarray, label_names: pa.Array
) -> pa.Array:
    starts = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(words.text_of, prepend=-1)
    )
    lengths = np.diff(starts, append=len(labels))
    keep_mask = has_language[words.text_of[starts]]
    starts = starts[keep_mask]
    lengths = lengths[keep_mask]
    text_indices = words.text_of[starts]
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(labels[starts]),
            starts - np.searchsorted(words.text_of, text_indices),
            lengths,
        ],
        ["lang", "first_word", "n_words"],
    )
    offsets = np.searchsorted(text_indices, np.arange(len(has_language) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, spans)


def _build_lexicons(labelled_df: DataFrame, min_frequency: float) -> pa.Table:
    """Return frequent (``lang``, ``word``) pairs, at most 1 / ``min_frequency`` per language."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_text_chunks(batches):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                chunk_counts = word_counts(split_words(pc.utf8_lower(texts)))
                yield chunk_counts.add_column(
                    0, "lang", pa.repeat(lang, len(chunk_counts))
                )

    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: merge_counts(count_per_chunk(batches)),
        "lang string, word string, count bigint",
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    totals = dict(counts_df.groupBy("lang").sum("count").collect())
    # Without a minimum count, a small corpus would put even words seen once in the lexicons, and
    # the CRF would overfit to the lexicon features.
    is_frequent = col("count") >= greatest(
        min_frequency * _lookup_by_language(totals), lit(3)
    )
    return counts_df.filter(
        is_frequent & (length("word") <= _MAX_WORD_LENGTH)
    ).toArrow()


def _sample_passages(
    labelled_df: DataFrame, doc_counts: dict[str, int], max_per_language: int, seed: int
) -> list[tuple[str, str]]:
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / float(2**53)
    sampled_df = labelled_df.filter(
        uniform_hash * _lookup_by_language(doc_counts) < max_per_language
    ).distinct()
    # Split long words (e.g. in scripts without spaces) to bound the passage size.
    split_text = regexp_replace("text", rf"(\S{{{_MAX_WORD_LENGTH}}})", "$1 ")
    passage_pattern = lit(rf"(?:\S++\s{{0,8}}+){{1,{_PASSAGE_WORDS}}}+")
    passages_df = sampled_df.select(
        "lang",
        explode(regexp_extract_all(split_text, passage_pattern, 0)).alias("passage"),
    )
    sort_keys = [xxhash64(lit(seed), "passage"), "passage"]
    selected_df = get_top_n_per_group(
        passages_df, ["lang"], sort_keys, max_per_language, "rank"
    )
    return sorted(selected_df.select("lang", "passage").collect())


def _build_code_switched_chains(
    passages: list[tuple[str, str]], languages: Sequence[str], seed: int
) -> tuple[Words, np.ndarray]:
    """Randomly split each passage in two, then shuffle and concatenate segments into sequences."""
    rng = np.random.default_rng(seed)
    segments = []
    for lang, passage in passages:
        words = passage.encode().split()
        split_idx = rng.integers(len(words))
        segments += [
            (languages.index(lang), segment)
            for segment in (words[:split_idx], words[split_idx:])
        ]
    segments = [segments[i] for i in rng.permutation(len(segments))]
    sequences = [
        b" ".join(
            word
            for _, segment in segments[start : start + _PASSAGES_PER_CHAIN]
            for word in segment
        )
        for start in range(0, len(segments), _PASSAGES_PER_CHAIN)
    ]
    labels = np.array([label for label, segment in segments for _ in segment], np.int64)
    return split_words(pc.utf8_lower(pa.array(sequences, pa.string()))), labels


def _lookup_by_language(mapping: dict[str, int]) -> Column:
    keys = lit(list(mapping))
    values = lit(list(mapping.values()))
    return map_from_arrays(keys.cast("array<string>"), values.cast("array<long>"))[
        col("lang")
    ]
