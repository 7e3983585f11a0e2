"""The rows of a token-group matrix: groups of token sets, each stored with the union of its tokens.

Group members are stored compressed, so near-duplicates cost a few bytes each. They are decompressed
only when the union shows that a query could match one of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxreel.llm.arrays import (
    get_byte_buffer,
    distinct,
    equi_join_indices,
    numbers,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
)
from boxreel.llm.links import find_component_roots

# Minimum weight of a set, in tokens, so that a group's capacity bounds both its member and token counts.
MIN_WEIGHT = 256

# Approximate cost of enumerating one pair that shares a token, in cells of a matrix product.
_PAIR_COST = 256
_CORES_PER_GROUP = 8


class Members(NamedTuple):
    """Token sets with their (id, digest) nodes and sizes. ``tokens`` holds the shared tokens, rarest first."""

    nodes: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "Members":
        tokens, offsets = get_byte_buffer(rows.field("tokens"))
        nodes = np.column_stack([numbers(rows.field(name)) for name in ("id", "high")])
        return cls(
            nodes,
            numbers(rows.field("size")),
            np.diff(offsets) // 8,
            tokens.view(np.int64),
        )

    @classmethod
    def joined(cls, parts: Iterable["Members"]) -> "Members":
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> "Members":
        values = np.frombuffer(
            pa.input_stream(packed.as_buffer(), compression="zstd").read(), np.int64
        )
        nodes, sizes, lengths, tokens = np.split(
            values[1:], values[0] * np.array([2, 3, 4])
        )
        return cls(nodes.reshape(-1, 2), sizes, lengths, tokens)

    def pack(self) -> bytes:
        values = np.concatenate(
            [
                [len(self.sizes)],
                self.nodes.ravel(),
                self.sizes,
                self.lengths,
                self.tokens,
            ]
        )
        return pa.Codec("zstd", 3).compress(values, asbytes=True)

    def take(self, rows: np.ndarray | slice) -> "Members":
        token_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return Members(
            self.nodes[rows],
            self.sizes[rows],
            self.lengths[rows],
            self.tokens[token_idx],
        )

    @property
    def weights(self) -> np.ndarray:
        return np.maximum(self.sizes, MIN_WEIGHT)

    def prefixes(self, min_overlap: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix-filter tokens and their set indices. Any ``min_overlap`` fraction of a set includes one."""
        counts = np.maximum(
            self.lengths - ceil_fraction(min_overlap, self.sizes) + 1, 0
        )
        return self.tokens[
            concat_ranges(lengths_to_offsets(self.lengths)[:-1], counts)
        ], parent_indices(counts)


def ceil_fraction(fraction: Fraction, sizes: np.ndarray | int) -> np.ndarray | int:
    """Return ``fraction`` of each size, rounded up."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def count_overlaps(left: Members, right: Members, union: np.ndarray) -> np.ndarray:
    """Count the tokens of the sorted ``union`` shared by each pair of ``left`` and ``right`` sets.

    Frequent tokens are counted with a matrix product, and the rest by enumerating their pairs.
    """

    def to_coordinates(sets: Members) -> tuple[np.ndarray, np.ndarray]:
        columns = union.searchsorted(sets.tokens)
        in_union = union.take(columns, mode="clip") == sets.tokens
        return parent_indices(sets.lengths)[in_union], columns[in_union]

    def to_dense(n_rows: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros(
            (n_rows, is_frequent.sum()),
            np.float32 if len(union) < 1 << 24 else np.float64,
        )
        matrix[
            rows[is_frequent[columns]],
            np.cumsum(is_frequent)[columns[is_frequent[columns]]] - 1,
        ] = 1
        return matrix

    shape = (len(left.sizes), len(right.sizes))
    sides = [to_coordinates(left), to_coordinates(right)]
    pair_counts = np.multiply(
        *(np.bincount(columns, minlength=len(union)) for _, columns in sides)
    )
    is_frequent = pair_counts * _PAIR_COST > shape[0] * shape[1]
    overlaps = (to_dense(shape[0], *sides[0]) @ to_dense(shape[1], *sides[1]).T).astype(
        np.int64
    )
    (left_rows, left_columns), (right_rows, right_columns) = (
        np.stack(side)[:, ~is_frequent[side[1]]] for side in sides
    )
    left_idx, right_idx = equi_join_indices(left_columns, right_columns)
    return overlaps + np.bincount(
        left_rows[left_idx] * shape[1] + right_rows[right_idx], minlength=overlaps.size
    ).reshape(shape)


def _encode_edges(nodes: np.ndarray, roots: np.ndarray) -> list[list[int]]:
    """Encode the distinct (node, root) pairs of a forest as four integers each."""
    pairs = np.hstack([nodes, nodes[roots]])[(nodes != nodes[roots]).any(axis=1)]
    return [list(pair) for pair in sorted(set(map(tuple, pairs.tolist())))]


@dataclass(frozen=True)
class GroupMatcher:
    """Matches sets with Jaccard similarity of at least ``threshold``, in groups of total weight near ``capacity``."""

    threshold: Fraction
    capacity: int

    def form(self, candidates: pa.StructScalar) -> Iterator[dict]:
        """Cluster similar sets and pack them into groups. Each large connected component gets its own core group."""
        sets = Members.of(candidates["sets"].values)
        roots = find_component_roots(
            *np.nonzero(np.triu(self._linked(sets, sets, distinct(sets.tokens)))),
            len(sets.sizes)
        )
        is_core = (
            np.bincount(roots, sets.weights)[roots] * _CORES_PER_GROUP >= self.capacity
        )
        labels = np.where(is_core, roots, -1)
        for label in distinct(labels):
            rows = np.flatnonzero(labels == label)
            members = sets._replace(nodes=sets.nodes[roots]).take(rows)
            yield {
                "group": sets.nodes[rows[0], 1],
                "is_core": label >= 0,
                "token_union": distinct(members.tokens),
                "probes": distinct(members.prefixes(self.threshold)[0]),
                # The smaller set of a pair must share a larger fraction of its tokens, so a shorter prefix suffices.
                "columns": distinct(
                    members.prefixes(2 * self.threshold / (1 + self.threshold))[0]
                ),
                "members": members.pack(),
                "links": _encode_edges(
                    sets.nodes[rows], rows.searchsorted(roots[rows])
                ),
            }

    def ask(self, group: pa.StructScalar) -> Iterator[dict]:
        """For each of a group's ``partners``, yield the members with a probe token among its indexed tokens."""
        members = Members.unpack(group["members"])
        probes, member_idx = members.prefixes(self.threshold)
        for partner in group["partners"].values:
            queries = members.take(
                distinct(
                    member_idx[numbers(pc.is_in(probes, partner["tokens"].values))]
                )
            )
            yield {
                "group": partner["opened"].as_py(),
                "queries": queries.pack(),
                "weight": queries.weights.sum(),
            }

    def answer(self, group: pa.StructScalar) -> Iterator[dict]:
        """Prune ``queries`` by overlap with the group's token union, then verify the rest against its members."""
        union = numbers(group["token_union"].values)
        queries = Members.joined(map(Members.unpack, group["queries"]))
        in_union = (
            union.take(union.searchsorted(queries.tokens), mode="clip")
            == queries.tokens
        )
        max_overlaps = np.bincount(parent_indices(queries.lengths), in_union)
        queries = queries.take(
            np.flatnonzero(max_overlaps >= ceil_fraction(self.threshold, queries.sizes))
        )
        if not len(queries.sizes):
            return
        members = Members.unpack(group["members"])
        for batch in map(queries.take, slice_by_size(queries.weights, self.capacity)):
            left, right = np.nonzero(self._linked(batch, members, union))
            nodes = np.concatenate([batch.nodes, members.nodes])
            if len(left):
                roots = find_component_roots(left, right + len(batch.nodes), len(nodes))
                yield {
                    "group": group["group"].as_py(),
                    "links": _encode_edges(nodes, roots),
                }

    def _linked(self, left: Members, right: Members, union: np.ndarray) -> np.ndarray:
        overlaps = count_overlaps(left, right, union)
        return overlaps >= ceil_fraction(
            self.threshold, left.sizes[:, None] + right.sizes - overlaps
        )
