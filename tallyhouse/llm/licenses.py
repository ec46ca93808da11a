"""Licence detection using the Dice coefficient over word bigrams.

Texts and templates are normalised to lowercase alphanumeric tokens, so line wrapping, punctuation
and comment markers are ignored. A passage with bigram set A matches a template T if
2 |A & T| / (|A| + |T|) is at least the threshold t. This implies the size bounds

    t / (2 - t) |T|  <=  |A & T|  <=  |A|  <=  (2 - t) / t |T|,

which prune most templates for a text, and most passages for a template, before any comparison.
The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.license_templates import (
    COMMON_LICENSES,
    EQUIVALENT_WORDS,
    LicenseTemplate,
)
from tallyhouse.llm.words import lookup_indices, run_offsets, iter_text_chunks

_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    {
        "start": "int64",
        "end": "int64",
        "license": "string",
        "category": "string",
        "dice": "double",
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches`` for each row, ordered by position in the text.

    Each match has ``start`` and exclusive ``end`` offsets in code points, ``license``, ``category``
    and ``dice``. When passages overlap, the one with the higher Dice coefficient is kept. Ties are
    broken by template size (largest first), then by licence name.

    Null and empty texts have no matches, and texts are never truncated. Rows with null or duplicate
    ids are kept, other columns are ignored, and empty input produces empty output.
    """
    matcher = LicenseMatcher(templates, threshold)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], matcher.find(chunk["text"])], _RESULT_SCHEMA
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(scan_partition, from_arrow_schema(_RESULT_SCHEMA))


class _CompiledTemplate(NamedTuple):
    license: str
    category: str
    bigrams: frozenset[int]
    fewest_shared: int
    longest_passage: int


class _NormalisedTexts(NamedTuple):
    words: pa.Array
    text_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class LicenseMatcher:
    """Match texts against templates compiled to sets of bigram ids and sorted by size."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        if not templates or not 0 < threshold <= 1:
            raise ValueError(
                "give at least one template, and a threshold above 0 and at most 1"
            )
        normalised = _normalise(pa.array([template.text for template in templates]))
        vocab = sorted(
            set(normalised.words.to_pylist()).union(*EQUIVALENT_WORDS.items())
        )
        word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
        self._threshold = threshold
        self._spellings = pa.array(vocab)
        self._numbers = np.array(
            [word_to_id[EQUIVALENT_WORDS.get(word, word)] for word in vocab]
        )

        bigrams, within_text = self._bigrams(normalised)
        min_overlap_ratio = threshold / (2 - threshold)
        self._patterns = []
        for i, (license, category, _) in enumerate(templates):
            bigram_set = frozenset(
                bigrams[within_text & (normalised.text_of[:-1] == i)].tolist()
            )
            if not bigram_set:
                raise ValueError(f"a template of {license} has fewer than two words")
            bounds = math.ceil(len(bigram_set) * min_overlap_ratio - _EPSILON), int(
                len(bigram_set) / min_overlap_ratio + _EPSILON
            )
            self._patterns.append(
                _CompiledTemplate(license, category, bigram_set, *bounds)
            )
        self._patterns.sort(key=lambda template: len(template.bigrams))
        self._all_bigrams = pa.array(np.unique(bigrams[within_text]))

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        normalised = _normalise(texts)
        bigrams, within_text = self._bigrams(normalised)
        is_known = within_text & (
            lookup_indices(pa.array(bigrams), self._all_bigrams) >= 0
        )
        text_offsets = np.searchsorted(normalised.text_of, np.arange(len(texts) + 1))
        matches = []
        for start, end in zip(text_offsets, text_offsets[1:]):
            span = slice(start, max(start, end - 1))
            passages = self._passages(
                bigrams[span], set(bigrams[span][is_known[span]].tolist())
            )
            matches.append(
                [
                    (
                        normalised.starts[start + first_word],
                        normalised.ends[start + last_word],
                        *metadata,
                    )
                    for first_word, last_word, *metadata in passages
                ]
            )
        return matches

    def _bigrams(self, normalised: _NormalisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram ids and a mask of the bigrams that do not cross a text boundary."""
        encoded = normalised.words.dictionary_encode()
        indices = lookup_indices(encoded.dictionary, self._spellings)
        oov_ids = len(self._numbers) + np.arange(len(indices))
        word_ids = np.where(indices >= 0, self._numbers[indices], oov_ids)[
            encoded.indices.to_numpy()
        ]
        return word_ids[:-1] << 32 | word_ids[1:], np.diff(normalised.text_of) == 0

    def _passages(self, bigrams: np.ndarray, known_bigrams: set[int]) -> list[tuple]:
        """Return the best non-overlapping matches in a text.

        Each match is (first word index, last word index, licence, category, Dice coefficient).
        """
        candidates = [
            (
                -dice,
                -len(template.bigrams),
                template.license,
                template.category,
                first_word,
                last_word,
            )
            for template in takewhile(
                lambda t: t.fewest_shared <= len(known_bigrams), self._patterns
            )
            if len(shared_bigrams := known_bigrams & template.bigrams)
            >= template.fewest_shared
            for first_word, last_word, dice in _find_best_passages(
                bigrams, shared_bigrams, template
            )
            if dice >= self._threshold - _EPSILON
        ]
        covered = bytearray(len(bigrams) + 1)
        selected = []
        for neg_dice, _, license, category, first_word, last_word in sorted(candidates):
            if not any(covered[first_word : last_word + 1]):
                covered[first_word : last_word + 1] = b"\x01" * (
                    last_word + 1 - first_word
                )
                selected.append((first_word, last_word, license, category, -neg_dice))
        return sorted(selected)


def _find_best_passages(
    bigrams: np.ndarray, shared_bigrams: set[int], template: _CompiledTemplate
) -> Iterator[tuple[int, int, float]]:
    """Yield the passage with the highest Dice score starting at each run of matching bigrams."""
    hits = np.isin(bigrams, list(shared_bigrams))
    cumulative_hits = np.concatenate([[0], np.cumsum(hits)])
    starts = np.flatnonzero(hits & ~np.concatenate([[False], hits[:-1]]))
    ends = np.minimum(starts + template.longest_passage, len(hits))
    for start in starts[
        cumulative_hits[ends] - cumulative_hits[starts] >= template.fewest_shared
    ]:
        window = slice(start, start + template.longest_passage)
        is_new = np.zeros_like(hits[window])
        is_new[np.unique(bigrams[window], return_index=True)[1]] = True
        dice = (
            2
            * np.cumsum(is_new & hits[window])
            / (np.cumsum(is_new) + len(template.bigrams))
        )
        yield int(start), int(start + dice.argmax() + 1), float(dice.max())


def _normalise(texts: pa.Array) -> _NormalisedTexts:
    """Tokenise texts into lowercase alphanumeric words with their offsets.

    Characters are replaced one-to-one, so the offsets also apply to the original text.
    """
    cleaned = pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pN ]", " "))
    tokens = pc.split_pattern(cleaned, " ")
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    lengths = pc.utf8_length(tokens.flatten()).to_numpy().astype(np.int64)
    starts = run_offsets(lengths + 1)
    starts -= starts[tokens.offsets.to_numpy()[:-1]][text_indices]
    non_empty = lengths > 0
    return _NormalisedTexts(
        tokens.flatten().filter(non_empty),
        text_indices[non_empty],
        starts[non_empty],
        (starts + lengths)[non_empty],
    )
