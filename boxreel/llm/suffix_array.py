"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow.compute as pc

from boxreel.llm.arrays import changes, numbers, concat_ranges
from boxreel.llm.segments import padded_rows, substrings


def _compute_lcp(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent suffixes."""
    rows = padded_rows(data, lengths.max() + 1)[starts]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order, as (prefix length, first suffix, last suffix)."""
    depths, stack = np.append(lcp, 0), [(0, 0)]
    change_points = np.flatnonzero(changes(depths))
    for index, depth in zip(change_points.tolist(), depths[change_points].tolist()):
        first = index
        while depth < stack[-1][0]:
            length, first = stack.pop()
            yield length, first, index
        if depth > stack[-1][0]:
            stack.append((depth, first))


def maximal_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_text_start: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the left- and right-maximal repeats of at least ``min_length`` bytes that are prefixes of the given suffixes.

    ``is_text_start`` marks suffixes with no preceding byte. Returns each repeat's length, its
    occurrence count, and a flat array of the suffix indices of all occurrences, grouped by repeat.
    """
    order = numbers(pc.sort_indices(substrings(data, starts, lengths))).astype(np.int64)
    lcp = _compute_lcp(data, starts[order], lengths[order])
    intervals = lcp_intervals(np.where(lcp >= min_length, lcp, 0))
    length, first, last = (
        np.fromiter(chain.from_iterable(intervals), np.int64).reshape(-1, 3).T
    )
    preceding_bytes = np.where(
        is_text_start[order], -1 - order, data[starts[order] - 1]
    )
    run_ids = np.cumsum(changes(preceding_bytes))
    is_maximal = run_ids[first] != run_ids[last]
    counts = (last - first + 1)[is_maximal]
    return length[is_maximal], counts, order[concat_ranges(first[is_maximal], counts)]
