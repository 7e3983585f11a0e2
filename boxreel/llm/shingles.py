"""Compute word shingle sets for batches of texts, as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxreel.llm.arrays import (
    ascii_lower,
    get_byte_buffer,
    distinct,
    sliding_uint64,
    numbers,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)

_CHUNK_BYTES = 256 << 10
# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and its hash after ASCII lowercasing. ``data`` must end with a space."""
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & (data - 0x09 > 4), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    limb_counts = (lengths + 7) // 8
    limb_offsets = 8 * concat_ranges(0, limb_counts)
    excess_bytes = np.maximum(limb_offsets + 8 - np.repeat(lengths, limb_counts), 0)
    limbs = sliding_uint64(ascii_lower(data))[
        np.repeat(starts, limb_counts) + limb_offsets
    ] << (8 * excess_bytes).view(np.uint64)
    limb_hashes = mix64(
        limbs + (limb_offsets + 8 - excess_bytes).view(np.uint64) * _STRIDE
    )
    return starts, mix64(
        np.add.reduceat(limb_hashes, lengths_to_offsets(limb_counts)[:-1])
    )


def hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened word hashes and per-text word counts for each chunk of texts."""
    for chunk in slice_by_size(numbers(pc.binary_length(texts)) + 1, _CHUNK_BYTES):
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise(texts[chunk], b"", b" ")
        )
        starts, word_hashes = _word_hashes(data)
        yield word_hashes, np.diff(starts.searchsorted(offsets))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    for word_hashes, word_counts in hash_words(texts):
        offsets = lengths_to_offsets(word_counts + shingle_size)
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        combined = np.zeros(offsets[-1], np.uint64)
        for step in range(shingle_size):
            combined = combined * _STRIDE + padded[step : step + offsets[-1]]
        shingles = mix64(combined).view(np.int64)
        for offset, n_words in zip(offsets.tolist(), word_counts.tolist()):
            yield distinct(
                shingles[
                    offset : offset + max(n_words - shingle_size + 1, min(n_words, 1))
                ]
            )
