"""A bidirectional FM-index over word ids (Ferragina and Manzini, 2000; Lam et al., 2009).

A phrase is represented by two suffix array intervals of equal size: one for the text and one for the
reversed text. The Burrows-Wheeler transform holds the preceding words over the first interval and the
following words over the second. The text itself is not stored.
"""

from itertools import batched
from typing import NamedTuple

import numpy as np

from boxreel.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# The id that separates segments of a text. It never occurs in a phrase.
SEPARATOR_ID = 0

_LOW_32_MASK = (1 << 32) - 1


def burrows_wheeler(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the id preceding each suffix of a cyclic text, with suffixes sorted by their first ``depth`` ids.

    This partial sort is enough to extend phrases of up to ``depth`` words, and long repeats add no cost.
    It uses an LSD radix sort, packing as many ids into each pass as fit in a 64-bit key.
    """
    text, order = text.astype(np.int32), np.arange(len(text))
    id_bits = int(text.max(initial=1)).bit_length()
    position_bits = len(text).bit_length()
    for offsets in reversed([*batched(range(depth), (63 - position_bits) // id_bits)]):
        keys = np.zeros(len(text), np.int64)
        for offset in offsets:
            keys <<= id_bits
            keys |= np.roll(text, -offset)
        order = order[
            np.sort(keys[order] << position_bits | np.arange(len(text)))
            & (1 << position_bits) - 1
        ]
    return np.roll(text, 1)[order]


class Phrases(NamedTuple):
    """Equal-length phrases: ``words`` as rows of ids, the start of each interval, and occurrence ``counts``."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> "Phrases":
        return Phrases(*(column[rows] for column in self))

    def mirrored(self) -> "Phrases":
        return Phrases(self.words[:, ::-1], self.backward, self.forward, self.counts)


class _DirectionalIndex:
    """One direction of the index: each suffix's first id, and the LF mapping to the suffix starting one id earlier."""

    def __init__(self, bwt: np.ndarray):
        sorted_keys = np.sort(bwt.astype(np.int64) << 32 | np.arange(len(bwt)))
        self.firsts = (sorted_keys >> 32).astype(np.int32)
        self._earlier = np.empty(len(bwt), np.int32)
        self._earlier[sorted_keys & _LOW_32_MASK] = np.arange(len(bwt))

    def prepend(self, phrases: Phrases) -> Phrases:
        """Extend each phrase by every preceding id. The extensions partition its backward interval in id order."""
        mapped = np.sort(
            parent_indices(phrases.counts) << 32
            | self._earlier[concat_ranges(phrases.forward, phrases.counts)]
        )
        starts, counts = find_runs(
            mapped & ~_LOW_32_MASK | self.firsts[mapped & _LOW_32_MASK]
        )
        parents = mapped[starts] >> 32
        forward = mapped[starts] & _LOW_32_MASK
        backward = (phrases.backward - lengths_to_offsets(phrases.counts)[:-1])[
            parents
        ] + starts
        return Phrases(
            np.column_stack([self.firsts[forward], phrases.words[parents]]),
            forward,
            backward,
            counts,
        )


class FmIndex:
    """The index of a text ending in ``SEPARATOR_ID``, built from the BWTs of the text and its reverse."""

    def __init__(self, forward: np.ndarray, backward: np.ndarray):
        self._forward = _DirectionalIndex(forward)
        self._backward = _DirectionalIndex(backward)

    def words(self) -> Phrases:
        starts, counts = find_runs(self._forward.firsts)
        unigrams = Phrases(self._forward.firsts[starts, None], starts, starts, counts)
        return unigrams.take(unigrams.words[:, 0] != SEPARATOR_ID)

    def left_extensions(self, phrases: Phrases) -> Phrases:
        return self._forward.prepend(phrases)

    def right_extensions(self, phrases: Phrases) -> Phrases:
        return self._backward.prepend(phrases.mirrored()).mirrored()

    def longer(self, phrases: Phrases) -> Phrases:
        """Return the intersection of the one-word left and right extensions of ``phrases``."""
        left = self.left_extensions(phrases)
        is_right_extension = np.zeros(len(self._forward.firsts), bool)
        is_right_extension[self.right_extensions(phrases).forward] = True
        return left.take(is_right_extension[left.forward])
