"""Find the full-length maximal repeats in a corpus, with all their occurrences.

The sharded search in ``suffix_dedup`` finds the passages shared between documents and the offsets
at which repeats start. Only suffixes starting at those offsets are added to a global suffix array
of the distinct passages, truncated by ``suffix_heads`` to the length their repeats need. Spark
range-partitions and sorts the array, and a stack-based scan of each block traverses the LCP
interval tree. Intervals that cross block boundaries are merged, so even a passage found in a third
of all documents does not become a hot key. An interval is a maximal repeat if it is left-diverse,
that is, its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.llm.arrays import get_byte_buffer, numbers, lengths_to_offsets, mix64
from boxreel.llm.documents import ORDERING_ID_EXPR
from boxreel.llm.scratch import settle
from boxreel.llm.sorted_blocks import group_with_neighbours
from boxreel.llm.sparse_table import SparseTable
from boxreel.llm.suffix_array import lcp_intervals
from boxreel.llm.suffix_dedup import NO_BYTE, find_shared_passages
from boxreel.llm.suffix_heads import suffix_heads
from boxreel.operators.joins import join_skewed
from boxreel.operators.ordering import with_row_numbers

_RANKS_PER_BATCH = 4096
# The aggregate function that merges each statistic of an interval spanning several blocks.
_MERGE_AGGREGATIONS = {
    "branches": "max",
    "first": "min",
    "last": "max",
    "n_occurrences": "sum",
    "first_doc_id": "min",
    "last_doc_id": "max",
    "least_before": "min",
    "greatest_before": "max",
}


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return np.append(left[: len(right)] != right[: len(left)], True).argmax()


def _boundary_intervals(lcp: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Return (length, last matching suffix) for each prefix length from ``min_length`` that the first two suffixes share."""
    lengths = np.arange(min_length, lcp[0] + 1)
    return zip(lengths, np.searchsorted(-np.minimum.accumulate(lcp), -lengths, "right"))


def _build_partial_intervals(min_length: int, block: pa.Table) -> pa.Table:
    """Compute partial aggregates for each LCP interval over the block's own suffixes.

    Intervals that extend into a neighbouring block get a ``digest`` of their text as a merge key.
    """
    block = block.sort_by("position")
    data, offsets = get_byte_buffer(block["suffix"].combine_chunks())
    suffixes = np.split(data, offsets[1:-1])
    own_rows = np.flatnonzero(numbers(block["is_own"]))
    last_row = len(block) - 1
    lcp = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(suffixes)], np.int64
    )
    # Include each suffix twice, because its passage may occur more than once.
    doubled_lcp = np.insert(lcp, np.arange(len(block)), np.diff(offsets))
    doubled_intervals = lcp_intervals(
        np.where(doubled_lcp >= min_length, doubled_lcp, 0)
    )
    intervals = {
        (length, first // 2, last // 2): 1 for length, first, last in doubled_intervals
    }
    # The tree may branch in another block at any prefix length shared across a block boundary.
    if own_rows[0] > 0:
        intervals = {
            (length, 0, last): 0
            for length, last in _boundary_intervals(lcp, min_length)
        } | intervals
    if own_rows[-1] < last_row:
        intervals = {
            (length, last_row - from_end, last_row): 0
            for length, from_end in _boundary_intervals(lcp[::-1], min_length)
        } | intervals
    candidates = [(*interval, branches) for interval, branches in intervals.items()]
    length, first, last, branches = np.array(
        [row for row in candidates if row[1] <= own_rows[-1] and row[2] >= own_rows[0]]
    ).T

    digest = np.zeros(len(length), np.int64)
    for crosses_boundary, suffix in (
        (first < own_rows[0], suffixes[0]),
        (last > own_rows[-1], suffixes[-1]),
    ):
        prefix_hashes = (
            mix64(np.arange(len(suffix), dtype=np.uint64) << 8 | suffix)
            .cumsum()
            .view(np.int64)
        )
        digest[crosses_boundary] = prefix_hashes[length[crosses_boundary] - 1] | 1
    first, last = np.maximum(first, own_rows[0]), np.minimum(last, own_rows[-1])
    cumulative_copies = lengths_to_offsets(numbers(block["copies"]))

    def range_min(column: str) -> np.ndarray:
        return SparseTable(numbers(block[column])).minimum(first, last)

    def range_max(column: str) -> np.ndarray:
        return ~SparseTable(~numbers(block[column])).minimum(first, last)

    stats = [
        branches,
        range_min("position"),
        range_max("position"),
        cumulative_copies[last + 1] - cumulative_copies[first],
    ]
    stats += [
        range_min("first_id"),
        range_max("last_id"),
        range_min("before"),
        range_max("before"),
    ]
    return pa.table(
        {"digest": digest, "length": length, **dict(zip(_MERGE_AGGREGATIONS, stats))}
    )


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats and the tables needed to locate their occurrences.

    ``groups`` has one row per repeat: ``repeat_id``, ``length`` in bytes, ``n_occurrences`` and ``first_doc_id``.
    A repeat occurs at the ``suffixes`` in positions ``first`` to ``last``. Each suffix starts at an ``offset``
    in a ``passage``, and ``places`` lists the ``doc_id`` and ``start`` of every occurrence of that passage.
    """

    groups: DataFrame
    suffixes: DataFrame
    places: DataFrame

    def occurrences(self) -> DataFrame:
        """Return every occurrence of every repeat. Nested repeats are included, so this can exceed the corpus size."""
        batches = derive(
            self.groups, first=f"explode(sequence(first, last, {_RANKS_PER_BATCH}))"
        )
        ranks_expr = (
            f"explode(sequence(first, least(first + {_RANKS_PER_BATCH - 1}, last)))"
        )
        members = settle(
            derive(batches.repartition("repeat_id", "first"), position=ranks_expr)
        )
        joined = join_skewed(
            self.places,
            settle(join_skewed(members, self.suffixes, ["position"])),
            ["passage"],
        )
        return project(
            joined,
            "repeat_id",
            "length",
            "first_doc_id",
            "doc_id",
            start="start + offset",
        )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    skew_threshold: int = 4096,
    block_rows: int = 1024,
) -> Repeats:
    """Find the maximal repeats of at least ``min_bytes`` that occur in two or more documents.

    A repeat is maximal if no extension of it occurs as often. Repeats have no maximum length, and
    may be nested or overlap. ``skew_threshold`` and ``block_rows`` only affect performance, not the
    result. Edge-case rows are handled as in ``remove_repeats``.
    """
    locations = settle(
        derive(
            find_shared_passages(docs, min_bytes, skew_threshold),
            passage="unhex(md5(content))",
        )
    )
    passages = aggregate(
        locations,
        ["passage"],
        content="any_value(content)",
        offsets="any_value(offsets)",
        copies="count(*)",
        first_id=f"min({ORDERING_ID_EXPR})",
        last_id=f"max({ORDERING_ID_EXPR})",
    )
    # Every suffix row references its passage, and a numeric surrogate key is much smaller than the digest.
    passages = settle(derive(passages, number="monotonically_increasing_id()"))
    suffixes = suffix_heads(passages.drop("passage"), min_bytes)
    suffixes = with_row_numbers(suffixes, "position", 0, ["suffix", "number", "offset"])
    schema = ", ".join(
        f"{name} bigint" for name in ("digest", "length", *_MERGE_AGGREGATIONS)
    )
    blocks = group_with_neighbours(suffixes.drop("number", "offset"), block_rows)
    partial_intervals = blocks.applyInArrow(
        lambda block: _build_partial_intervals(min_bytes, block), schema
    )
    is_left_diverse = f"least_before = {NO_BYTE} OR least_before < greatest_before"
    is_maximal = f"branches = 1 AND first_doc_id < last_doc_id AND ({is_left_diverse})"
    intervals = aggregate(
        derive(
            partial_intervals.where(f"digest != 0 OR ({is_maximal})"),
            whole_from="IF(digest = 0, first, NULL)",
        ),
        ["digest", "whole_from", "length"],
        **{
            name: f"{agg_func}({name})"
            for name, agg_func in _MERGE_AGGREGATIONS.items()
        },
    )
    repeats = derive(intervals.where(is_maximal), repeat_id="xxhash64(first, length)")
    groups = settle(
        repeats.select(
            "repeat_id", "length", "n_occurrences", "first_doc_id", "first", "last"
        )
    )
    suffix_passages = suffixes.join(passages.select("number", "passage"), "number")
    return Repeats(
        groups,
        suffix_passages.select("position", "passage", "offset"),
        locations.drop("content", "offsets"),
    )
