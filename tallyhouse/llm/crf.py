"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import (
    Words,
    lookup_indices,
    positions_within_runs,
    splitmix64_finalise,
    run_offsets,
)

HASHED_FEATURES = 1 << 17

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEARNING_RATE = 0.15
_MOMENTUM = 0.8
_SCALE_MEMORY = 0.99
_PENALTY = 1.0


class Features(NamedTuple):
    """Sparse word features as parallel arrays of vocabulary indices and feature indices."""

    word: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class WordCrf:
    """A CRF with one lexicon and row of feature ``weights`` per label, plus ``transitions``."""

    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        features = extract_word_features(words.distinct, self.lexicons)
        potentials = _compute_potentials(self.weights, features, len(words.distinct))
        return forward_backward(
            potentials[words.codes], self.transitions, words.per_text
        )[0]


def fit_crf(
    words: Words, labels: np.ndarray, lexicons: Sequence[pa.Array], steps: int
) -> WordCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam."""
    num_labels = len(lexicons)
    vocab_size = len(words.distinct)
    features = extract_word_features(words.distinct, lexicons)
    used_ids, dense_ids = np.unique(features.feature, return_inverse=True)
    features = Features(features.word, dense_ids)
    one_hot = np.eye(num_labels)[labels]
    bigram_starts = np.flatnonzero(np.diff(words.text_of) == 0)
    observed_transitions = one_hot[bigram_starts].T @ one_hot[bigram_starts + 1]

    weights = np.zeros((num_labels, len(used_ids)))
    transitions = np.zeros((num_labels, num_labels))
    weight_optimiser = _Adam()
    transition_optimiser = _Adam()
    for _ in range(steps):
        potentials = _compute_potentials(weights, features, vocab_size)[words.codes]
        marginals, expected_transitions = forward_backward(
            potentials, transitions, words.per_text
        )
        errors = [
            np.bincount(words.codes, e, vocab_size) for e in (one_hot - marginals).T
        ]
        gradient = [
            np.bincount(features.feature, e[features.word], len(used_ids))
            for e in errors
        ]
        weights += weight_optimiser.step(np.array(gradient) - _PENALTY * weights)
        transitions += transition_optimiser.step(
            observed_transitions - expected_transitions
        )

    all_weights = np.zeros((num_labels, HASHED_FEATURES + num_labels), np.float32)
    all_weights[:, used_ids] = weights
    return WordCrf(lexicons, all_weights, transitions)


def has_letter(words: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that contain a Unicode letter."""
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)


def extract_word_features(words: pa.Array, lexicons: Sequence[pa.Array]) -> Features:
    """Extract hashed character n-grams, prefixes and suffixes, plus lexicon membership features.

    Words without letters have no features, so their labels are inferred from their neighbours.
    """
    word_ids = np.flatnonzero(has_letter(words))
    words = words.take(word_ids)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    char_word_ids = np.repeat(word_ids, lengths)
    positions = positions_within_runs(lengths)
    remaining = np.repeat(lengths, lengths) - positions

    feature_pairs = []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = splitmix64_finalise(
            ngram_hashes + np.roll(code_points, 1 - size)
        )
        masks = [(positions == 0) & (remaining >= size), remaining == size]
        if size <= _MAX_NGRAM_LENGTH:
            masks.append(remaining >= size)
        for mask_idx, mask in enumerate(masks):
            buckets = (ngram_hashes[mask] >> 20 * mask_idx).astype(np.int64) & (
                HASHED_FEATURES - 1
            )
            feature_pairs.append((char_word_ids[mask], buckets))
    for label, lexicon in enumerate(lexicons):
        matched_ids = word_ids[lookup_indices(words, lexicon) >= 0]
        feature_pairs.append(
            (matched_ids, np.full(len(matched_ids), HASHED_FEATURES + label))
        )
    return Features(*map(np.concatenate, zip(*feature_pairs, strict=True)))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    ``potentials`` has one row of positive values per position in the concatenated sequences.
    The sequences are packed in time-major order, longest first, so each time step needs only a
    slice and one matrix product.
    """
    steps = positions_within_runs(lengths)
    batch_sizes = np.bincount(steps)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = run_offsets(batch_sizes)[steps] + np.repeat(rank, lengths)
    packed = np.empty_like(potentials)
    packed[packed_idx] = potentials
    bounds = [0, *np.cumsum(batch_sizes).tolist()]

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current slices for the sequences still active at ``step``."""
        prev_start, start, end = bounds[step - 1 : step + 2]
        return slice(prev_start, prev_start + end - start), slice(start, end)

    factors = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    forward = packed / (packed @ ones)
    for prev, curr in map(get_step_slices, range(1, len(batch_sizes))):
        alpha = (forward[prev] @ factors) * packed[curr]
        forward[curr] = alpha / (alpha @ ones)

    backward = np.ones_like(packed)
    expected = np.zeros_like(factors)
    for prev, curr in map(get_step_slices, range(len(batch_sizes) - 1, 0, -1)):
        weighted_beta = packed[curr] * backward[curr]
        prev_beta = weighted_beta @ factors.T
        normaliser = (prev_beta * forward[prev]) @ ones
        backward[prev] = prev_beta / normaliser
        expected += (forward[prev] / normaliser).T @ weighted_beta
    return (forward * backward)[packed_idx], expected * factors


def _compute_potentials(
    weights: np.ndarray, features: Features, vocab_size: int
) -> np.ndarray:
    scores = np.array(
        [
            np.bincount(features.word, row[features.feature], vocab_size)
            for row in weights
        ]
    )
    return np.exp(np.maximum(scores - scores.max(axis=0), -30).T, order="C")


class _Adam:
    def __init__(self) -> None:
        self.steps, self.mean, self.square = 0, 0.0, 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = _MOMENTUM * self.mean + (1 - _MOMENTUM) * gradient
        self.square = _SCALE_MEMORY * self.square + (1 - _SCALE_MEMORY) * gradient**2
        scale = np.sqrt(self.square / (1 - _SCALE_MEMORY**self.steps)) + 1e-8
        return _LEARNING_RATE * self.mean / (1 - _MOMENTUM**self.steps) / scale
