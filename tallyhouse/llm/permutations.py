"""Pivot permutations and their inverted index for a single shard of vectors.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008): ranking a set of pivots by distance gives nearly the same order for nearby vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import run_offsets

PIVOT_TYPE = np.dtype("<u2")
_ROWS_PER_PRODUCT = 512


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def normalise_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and the logarithms of their original norms."""
    scale = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny)
    scaled = matrix / scale[:, None]
    norms = np.maximum(np.linalg.norm(scaled, axis=1), np.finfo(float).tiny)
    return (scaled / norms[:, None]).astype(np.float32), np.log(scale) + np.log(norms)


def find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``prefix_length`` nearest pivots, nearest first."""
    prefixes = np.empty((len(unit_vectors), prefix_length), PIVOT_TYPE)
    for start in range(0, len(unit_vectors), _ROWS_PER_PRODUCT):
        rows = slice(start, start + _ROWS_PER_PRODUCT)
        distances = -unit_vectors[rows] @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1, axis=1)[
            :, :prefix_length
        ]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        prefixes[rows] = np.take_along_axis(nearest, order, axis=1)
    return prefixes


class InvertedIndex:
    """Maps each pivot to the vectors whose prefix contains it, and its position in each prefix."""

    def __init__(self, prefixes: np.ndarray, pivot_count: int) -> None:
        self._vectors, prefix_length = prefixes.shape
        self._earliness = np.arange(prefix_length, 0, -1, dtype=np.uint8)
        postings = np.argsort(prefixes.ravel(), kind="stable")
        self._posted_vector = (postings // prefix_length).astype(np.int32)
        self._posted_earliness = self._earliness[postings % prefix_length]
        self._sizes = np.bincount(prefixes.ravel(), minlength=pivot_count)
        self._starts = run_offsets(self._sizes)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from ``prefix`` to each indexed vector's prefix.

        A missing pivot is ranked just past the end. Only the posting lists for pivots in ``prefix``
        are read. Starting from the distance between disjoint prefixes, each shared pivot subtracts
        twice the smaller of its two distances from the end.
        """
        sizes = self._sizes[prefix]
        posting_slices = list(
            map(slice, self._starts[prefix], self._starts[prefix] + sizes)
        )
        vector_indices = np.concatenate(
            [self._posted_vector[span] for span in posting_slices]
        )
        reverse_ranks = np.concatenate(
            [self._posted_earliness[span] for span in posting_slices]
        )
        overlap = np.minimum(reverse_ranks, np.repeat(self._earliness, sizes))
        max_distance = len(prefix) * (len(prefix) + 1)
        return (
            max_distance - 2 * np.bincount(vector_indices, overlap, self._vectors)
        ).astype(np.uint16)


def rerank(
    query: np.ndarray,
    matrix: np.ndarray,
    ids: np.ndarray,
    ranking: np.ndarray,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores by exact inner product; ties go to the smaller id.

    Candidates are scored in ``ranking`` order. The candidate count is uncapped and doubles until
    the newer half contributes at most a ``tolerance`` fraction of the top ``k``, so an uninformative
    ranking degrades to a full scan. Rows must be distinct, because duplicates of one vector could
    fill the newer half without entering the top ``k``.
    """
    scores, num_candidates = np.empty(0), 8 * k
    while True:
        new_scores = np.einsum(
            "ij,j->i", matrix[ranking[len(scores) : num_candidates]], query
        )
        scores = np.concatenate([scores, new_scores])
        top_k = np.flatnonzero(scores >= np.sort(scores)[-k:][:1])
        top_k = top_k[np.lexsort((ids[ranking[top_k]], -scores[top_k]))[:k]]
        if (
            len(scores) == len(ranking)
            or np.sum(top_k >= num_candidates // 2) <= tolerance * k
        ):
            return ranking[top_k], scores[top_k]
        num_candidates *= 2
