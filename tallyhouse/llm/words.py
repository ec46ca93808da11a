"""Splitting texts into words inside tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 500_000


class Words(NamedTuple):
    """The words of some texts, one after another, as places in the list of distinct words."""

    distinct: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    per_text: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``chunk_bytes`` of ``text``. A longer text stays whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk = np.cumsum(sizes, dtype=np.int64) // chunk_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk, prepend=-1)), len(chunk)]
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.not_equal(pc.binary_length(flat), 0)
    encoded = flat.filter(is_word).dictionary_encode()
    text_of = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    per_text = np.bincount(text_of, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_of, per_text)


def word_counts(words: Words) -> pa.Table:
    """``word`` and ``count`` for each distinct word."""
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    return pa.table({"word": words.distinct, "count": counts})


def merge_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Add up ``count`` by the other columns, as far as a bounded buffer allows."""

    def merged(held: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = [name for name in held[0].column_names if name != "count"]
        groups = pa.concat_tables(held).group_by(keys, use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns([*keys, "count"])
            .to_batches()
        )

    held: list[pa.Table] = []
    for table in tables:
        held.append(table)
        if sum(map(len, held)) >= _MAX_BUFFERED_COUNTS:
            yield from merged(held)
            held = []
    if held:
        yield from merged(held)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def lookup_indices(strings: pa.Array, listed: pa.Array) -> np.ndarray:
    """The place of each string in a list, or -1."""
    return pc.index_in(strings, listed.cast(strings.type)).fill_null(-1).to_numpy()


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of the runs."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
