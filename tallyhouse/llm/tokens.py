"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import codecs
import os
import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.words import hash_strings, iter_text_chunks

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_RUN, _SEPARATOR = 32, "0"
_SPACE = ord(" ")
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-џ]+$"

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 upward.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed as little-endian uint32). Only documents longer than ``max_length`` are
    split, and only the first piece can be shorter. ``tokenizer_path`` is a ``tokenizers`` file that
    must be readable on the driver; executors need no copy. Special tokens that appear in the input
    are encoded as ordinary text.

    A null or empty text produces one piece containing only ``eos_id``. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bytes_per_id = ID_TYPE.itemsize
    eos_bytes = _pack_ids([eos_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_json)
        for chunk in iter_text_chunks(batches):
            pieces = []
            for row_index, ids in enumerate(encoder.encode(chunk["text"])):
                ids += eos_bytes
                n_tokens, start = len(ids) // bytes_per_id, 0
                ends = range(
                    n_tokens % max_length or max_length, n_tokens + 1, max_length
                )
                for piece_index, end in enumerate(ends):
                    content = ids[start * bytes_per_id : end * bytes_per_id]
                    pieces.append((row_index, piece_index, start, end - start, content))
                    start = end
            row_indices, piece_indices, starts, lengths, contents = zip(
                *pieces, strict=True
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(list(row_indices)),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids": pa.array(contents, pa.binary()),
                }
            )
        # Workers are reused across tasks, and Arrow's pool would retain the encoder's freed memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's internal cache is not freed with it, so a worker would leak one per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._forget_words()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must not be null."""
        if not self._by_word:
            return list(map(self._encode_text, texts.to_pylist()))
        cache_arrays = (self._words, self._ids, self._hashes, self._places)
        if sum(array.nbytes for array in cache_arrays) > _MAX_CACHE_BYTES:
            self._forget_words()
        words, text_bounds = _split_at_token_boundaries(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        offsets, content = _get_buffers(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return [
            content[start:end].tobytes()
            for start, end in pairwise(offsets[text_bounds])
        ]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching misses.

        Binary search over sorted hashes avoids a hash table, which would take several times the
        memory of the cached words. Each candidate is compared with the actual word, so a hash
        collision only costs an extra encoding.
        """
        hashes = hash_strings(words)
        slots = np.searchsorted(self._hashes, hashes)
        indices = np.zeros(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if len(self._words):
            indices = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        misses = np.flatnonzero(is_miss)[np.argsort(hashes[is_miss])]
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], indices[misses])
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return indices

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )
        self._hashes, self._places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain_words(
            words.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        other_ids = self._encode_each(words.filter(~is_plain).to_pylist())
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_plain_words(self, words: Sequence[str]) -> pa.Array:
        """Encode alphabetic words directly with the BPE model, bypassing the pre-tokenizer.

        The pre-tokenizer dominates the runtime and would only map these words to the byte alphabet.
        Words are encoded in batches, separated by a digit, which never merges with a letter or space.
        """
        tokenize, ids = self._tokenizer.model.tokenize, []
        for start in range(0, len(words), _WORDS_PER_RUN):
            batch = (
                _SEPARATOR.join(words[start : start + _WORDS_PER_RUN]) + _SEPARATOR
            ).encode()
            ids += [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(batch, None, _BYTE_ALPHABET)[0]
                )
            ]
        ids = np.array(ids, ID_TYPE)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        if len(word_ends) != len(words):
            return self._encode_each(words)
        offsets = ID_TYPE.itemsize * np.append(0, word_ends - np.arange(len(word_ends)))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, word_ends))]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_each(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(map(self._encode_text, texts), pa.large_binary())

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE, which splits text into words before merging bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_at_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the token boundaries that can be determined from ASCII characters alone.

    Splits occur after a run of letters, before whitespace that follows a visible character, and
    before the last whitespace character preceding a visible one. That whitespace character is a
    separate token unless it is a plain space.

    Returns the words and the offsets of each text within the word array.
    """
    offsets, content = _get_buffers(texts.cast(pa.large_string()))
    offsets, content = offsets - offsets[0], content[offsets[0] : offsets[-1]]
    is_visible = (content > _SPACE) & (content < 127)
    is_letter = ((content | _SPACE) >= ord("a")) & ((content | _SPACE) <= ord("z"))
    is_line_break_or_tab = (content >= ord("\t")) & (content <= ord("\r"))
    is_whitespace = is_line_break_or_tab | (content == _SPACE)

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True
    is_last_whitespace = is_whitespace[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & is_line_break_or_tab[:-1]
    is_boundary[1:-1] |= (
        is_visible[:-1] & is_whitespace[1:]
        | is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, content))
    )
    return words, np.searchsorted(bounds, offsets)


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a large string or large binary array."""
    _, offsets, content = values.buffers()
    slice_offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return slice_offsets, np.frombuffer(content or b"", np.uint8)
