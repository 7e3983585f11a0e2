"""Split texts into short overlapping segments, so that identical substrings fall in segments with the same anchor.

A window's anchor is its minimiser (Roberts et al., 2004): the minimum hash over the k-grams it
contains. It depends only on the window's bytes, and adjacent windows usually share it. A segment
is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from boxreel.llm.arrays import (
    as_binary,
    changes,
    distinct,
    sliding_uint64,
    parent_indices,
    slice_by_size,
    concat_ranges,
    mix64,
)

_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset in the concatenated texts, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray) -> "Segments":
        return Segments(*(column[indices] for column in self))


def padded_rows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view with one row of ``width`` bytes per position, zero-padded at the end."""
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short slices of ``data`` as an Arrow binary array."""
    width = lengths.max(initial=1)
    rows = padded_rows(data, width)
    chunks = [
        rows[starts[batch]][np.arange(width) < lengths[batch, None]]
        for batch in slice_by_size(lengths, 1 << 20)
    ]
    return as_binary(np.concatenate([data[:0], *chunks]), lengths)


def window_hashes(data: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    limbs = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, window_size - 8, 8), window_size - 8]:
        hashes = mix64(hashes + limbs[starts + offset])
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_changes(
    data: np.ndarray, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, and the new anchor at each."""
    limbs = sliding_uint64(data)
    n_candidates = window_size - anchor_bytes + 1
    n_windows = len(data) - window_size + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        hashes = np.zeros(
            min(_CHUNK_SIZE, n_windows - chunk_start) + n_candidates - 1, np.uint64
        )
        for offset in range(0, anchor_bytes, 8):
            hashes = (
                (hashes ^ hashes >> 29)
                + limbs[chunk_start + offset : chunk_start + offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed, n_candidates)
        change_points = np.flatnonzero(changes(minima))
        minimisers = hashes[minima[change_points] & ((1 << _POSITION_BITS) - 1)]
        starts.append(chunk_start + change_points[changes(minimisers)])
        anchors.append(minimisers[changes(minimisers)])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    return starts[changes(anchors)], mix64(anchors[changes(anchors)]).view(np.int64)


def find_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Return segments that cover every window of ``window_size`` bytes exactly once and never cross text boundaries."""
    anchor_bytes = 8 * max(1, window_size // 16)
    change_points, anchors = _anchor_changes(data, window_size, anchor_bytes)
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = distinct(np.concatenate([change_points, offsets, ends]))
    text_index = offsets.searchsorted(boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < ends[text_index])
    # Periodic text produces long runs with one anchor, so split runs at the normal maximum length.
    max_windows = window_size - anchor_bytes + 1
    segments_per_run = -(-np.diff(boundaries)[valid_runs] // max_windows)
    run_index = valid_runs[parent_indices(segments_per_run)]
    start = boundaries[run_index] + max_windows * concat_ranges(0, segments_per_run)
    anchor = anchors[change_points.searchsorted(start, "right") - 1]
    return Segments(
        text_index[run_index],
        start,
        np.minimum(boundaries[run_index + 1] - start, max_windows),
        anchor,
    )
