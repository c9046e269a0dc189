"""Vectorized word splitting and word shingling on the raw bytes of a batch of texts.

A word is a maximal run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headword.llm.arrays import (
    bounded_slices,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    release_unused_memory,
    splitmix64,
    unpack_binary,
)

SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class ShingleSets(NamedTuple):
    """Shingle sets in compressed sparse row (CSR) layout.

    The set for text ``i`` is ``vocabulary[members[offsets[i]:offsets[i + 1]]]``. Both the vocabulary
    and each text's members are sorted in ascending order.
    """

    vocabulary: np.ndarray
    members: np.ndarray
    offsets: np.ndarray


def _slice_texts(texts: pa.Array) -> list[pa.Array]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return [texts[rows] for rows in bounded_slices(lengths, SLICE_BYTES)] or [texts]


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    is_word_byte = np.pad((data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09), 1)
    continues_word = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return np.flatnonzero(is_word_byte[1:] & ~continues_word), np.flatnonzero(
        is_word_byte[:-1] & ~continues_word
    )


def count_words(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""

    def count_batch(texts: pa.Array) -> pa.Array:
        release_unused_memory()
        buffers = (
            unpack_binary(text_slice, np.uint8) for text_slice in _slice_texts(texts)
        )
        counts = [
            np.diff(np.searchsorted(_word_bounds(data, offsets)[0], offsets))
            for data, offsets in buffers
        ]
        return pa.array(np.concatenate(counts), pa.int64())

    return arrow_udf(count_batch, "long")(text)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle fingerprints in text order, and the number of shingles per text."""
    data, offsets = unpack_binary(pc.ascii_lower(texts), np.uint8)
    starts, ends = _word_bounds(data, offsets)
    n_chunks = (ends - starts + 7) // 8
    bytes_left = np.repeat(ends - starts, n_chunks) - 8 * concat_ranges(0, n_chunks)
    chunks = (
        sliding_uint64(data.tobytes())[np.repeat(ends, n_chunks) - bytes_left]
        & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    word_hashes = np.add.reduceat(
        splitmix64(chunks + bytes_left.astype(np.uint64) * HASH_MULTIPLIER),
        lengths_to_offsets(n_chunks)[:-1],
    )

    # Zero padding after each text stops shingles from spanning texts and completes a short text's only shingle.
    n_words = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = lengths_to_offsets(n_words + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        shingle_hashes = (
            shingle_hashes * HASH_MULTIPLIER + padded_hashes[i : i + padded_offsets[-1]]
        )
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return (
        splitmix64(shingle_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        counts,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct ``width``-word shingles as 64-bit fingerprints, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    release_unused_memory()
    fingerprints, counts = map(
        np.concatenate,
        zip(*(_hash_shingles(text_slice, width) for text_slice in _slice_texts(texts))),
    )
    vocabulary, vocab_indices = np.unique(fingerprints, return_inverse=True)
    row_prefixes = np.arange(len(texts) + 1) << 32
    packed_pairs = np.sort(np.repeat(row_prefixes[:-1], counts) | vocab_indices)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return ShingleSets(
        vocabulary,
        packed_pairs & 0xFFFFFFFF,
        np.searchsorted(packed_pairs, row_prefixes),
    )
