"""Shingling, MinHash signatures (Broder, 1997) and LSH band keys."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.llm.words import (
    hash_strings,
    positions_within_runs,
    splitmix64_finalise,
    split_words,
    run_offsets,
    iter_text_chunks,
)

# Signatures store four bits per MinHash value (Li and König, "b-Bit Minwise Hashing").
_MINIMA_PER_LONG = 16
_LOW_BITS_MASK = 0x1111111111111111
_TOLERANCE_STDDEVS = 5
_SHINGLES_PER_SLAB = 256


@dataclass(frozen=True)
class MinHashScheme:
    """Near-duplicate similarity threshold and LSH parameters for candidate generation.

    With the defaults, the false negative rate (no shared band) is 1 in 190,000 for pairs exactly at
    the threshold, and 1 in 170 million at a Jaccard similarity of 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    minima_per_band: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )
        if self.minima < 1 or self.minima % _MINIMA_PER_LONG:
            raise ValueError(
                f"bands x minima_per_band must be a multiple of {_MINIMA_PER_LONG}"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.minima_per_band


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct, ASCII-lowercased word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words produces one shingle containing all of them. A
    text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.concatenate(
        [hash_strings(words.distinct)[words.codes], np.zeros(shingle_size, np.uint64)]
    )
    shingle_counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    starts = np.repeat(
        run_offsets(words.per_text), shingle_counts
    ) + positions_within_runs(shingle_counts)
    text_lengths = np.repeat(words.per_text, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64_finalise(
            shingles + hashes[starts + offset] * (offset < text_lengths)
        )

    shingle_sets = []
    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
        text_shingles.sort()
        shingle_sets.append(
            np.concatenate(
                [
                    text_shingles[:1],
                    text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_shingles(texts_df: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``doc_id`` and the full set of hashed ``shingles`` for each row."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(chunk["text"], scheme.shingle_words)
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})

    return texts_df.mapInArrow(
        shingle_partition, "doc_id bigint, shingles array<bigint>"
    )


def sketch_texts(texts_df: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Compute a MinHash sketch for each row.

    Returns ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, the packed
    ``signature`` and the LSH ``buckets``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], scheme.shingle_words)
            minhashes = _compute_minhashes(shingle_sets, scheme)
            nibbles = (minhashes & 15).astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": _to_long_list_array(
                        nibbles[:, ::2] << 4 | nibbles[:, 1::2]
                    ),
                    "buckets": _to_long_list_array(
                        _compute_band_keys(minhashes, scheme)
                    ),
                }
            )

    return texts_df.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary,"
        " signature array<bigint>, buckets array<bigint>",
    )


def signatures_agree(left_col: str, right_col: str, scheme: MinHashScheme) -> Column:
    """Check whether two signatures share enough MinHash values to plausibly meet the threshold.

    The cutoff is five standard deviations below the expected number of matching values for a pair
    exactly at the similarity threshold.
    """
    mismatch_rate = 1 - scheme.threshold_percent / 100
    max_mismatches = scheme.minima * mismatch_rate + _TOLERANCE_STDDEVS * math.sqrt(
        scheme.minima * mismatch_rate * (1 - mismatch_rate)
    )
    mismatch_exprs = []
    for i in range(scheme.minima // _MINIMA_PER_LONG):
        xor_expr = f"({left_col}[{i}] ^ {right_col}[{i}])"
        any_bit_expr = " | ".join(
            f"shiftrightunsigned({xor_expr}, {shift})" for shift in range(4)
        )
        mismatch_exprs.append(f"bit_count(({any_bit_expr}) & {_LOW_BITS_MASK})")
    return expr(" + ".join(mismatch_exprs)) <= max_mismatches


def _compute_minhashes(
    shingle_sets: list[np.ndarray], scheme: MinHashScheme
) -> np.ndarray:
    """Return each set's minimum of ``a * x + b`` modulo 2^32 for every hash function.

    Each function uses a random odd ``a`` and a random ``b``. The high-order bits, which determine
    the minimum, form a universal multiply-shift hash.
    """
    coefficients = np.random.default_rng(scheme.seed).integers(
        0, 2**32, (2, scheme.minima), np.uint32
    )
    multipliers = coefficients[0] | 1
    offsets = coefficients[1]
    minhashes = np.full((len(shingle_sets), scheme.minima), 2**32 - 1, np.uint32)
    for signature, shingles in zip(minhashes, shingle_sets, strict=True):
        keys = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(keys), _SHINGLES_PER_SLAB):
            hashes = keys[start : start + _SHINGLES_PER_SLAB] * multipliers
            hashes += offsets
            np.minimum(signature, hashes.min(axis=0), out=signature)
    return minhashes


def _compute_band_keys(minhashes: np.ndarray, scheme: MinHashScheme) -> np.ndarray:
    bands = minhashes.reshape(len(minhashes), scheme.bands, scheme.minima_per_band)
    keys = splitmix64_finalise(np.arange(1, scheme.bands + 1, dtype=np.uint64))
    for i in range(scheme.minima_per_band):
        keys = splitmix64_finalise(keys + bands[:, :, i])
    return keys


def _to_long_list_array(matrix: np.ndarray) -> pa.Array:
    longs = np.ascontiguousarray(matrix).view(np.int64)
    offsets = np.arange(0, longs.size + 1, longs.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, longs.ravel())
