"""Build a prefix trie over conversation turns and measure the text saved by prefix sharing.

Once conversations are sorted, a node's members are contiguous, and its range ends where the longest
common prefix (LCP) of two adjacent conversations is shorter than its depth. Both ends of each
prefix's range are found by binary search in a sparse table of LCP lengths, with no stack or recursion.

The sorted rows are split into equal-sized blocks, so even a prefix shared by a third of all
conversations does not create a hot key. Each block emits partial aggregates for its nodes. Every node
statistic is a sum, min or max over the members, so the few nodes that span blocks are merged with a
simple aggregation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.llm.arrays import (
    as_binary,
    as_lists,
    get_byte_buffer,
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from boxreel.llm.documents import MAX_ID, TEXT_EXPR, hint_document_join
from boxreel.llm.scratch import settle
from boxreel.llm.sorted_blocks import group_with_neighbours
from boxreel.llm.sparse_table import SparseTable
from boxreel.operators.joins import join_skewed
from boxreel.operators.ordering import with_row_numbers

_DIGEST_BYTES = 16
_DIGESTS_PER_BATCH = 10_000
# Aggregate function used to merge each statistic of a node that spans several blocks.
_MERGE_AGGREGATIONS = {
    "depth": "min",
    "conv_id": "min",
    "parent_conv_id": "min",
    "first": "min",
    "last": "max",
    "n_children": "sum",
    "n_leaves": "sum",
    "saved_tokens": "sum",
}
_PARTIAL_NODE_SCHEMA = ", ".join(
    [
        "node_id binary, parent_id binary, is_cut boolean, ends array<bigint>",
        *(f"{name} bigint" for name in _MERGE_AGGREGATIONS),
    ]
)


class _Prefixes:
    """All prefixes of a batch of sorted conversations, including the empty prefix, grouped by conversation."""

    def __init__(self, conversations: pa.Table):
        self.turns = numbers(pc.list_value_length(conversations["sizes"])).astype(
            np.int64
        )
        self.starts = lengths_to_offsets(self.turns + 1)[:-1]
        self.row, self.depth = parent_indices(self.turns + 1), concat_ranges(
            0, self.turns + 1
        )
        digests = (
            get_byte_buffer(conversations["path"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(-1, 2)
        )
        self.digest = self._summed(
            mix64(digests + self.depth[self.depth > 0, None].astype(np.uint64))
        )
        self.size = self._summed(
            numbers(pc.list_flatten(conversations["sizes"])).astype(np.int64)
        )

    def _summed(self, turn_values: np.ndarray) -> np.ndarray:
        values = np.zeros((len(self.row), *turn_values.shape[1:]), turn_values.dtype)
        values[self.depth > 0] = turn_values
        running_totals = values.cumsum(axis=0)
        return running_totals - running_totals[self.starts[self.row]]

    def shared_with_previous(self) -> np.ndarray:
        """Return each conversation's LCP length with the previous one, in turns, or -1 for the first."""
        comparable = np.flatnonzero(
            (self.row > 0) & (self.depth <= self.turns[self.row - 1])
        )
        previous = self.starts[self.row[comparable] - 1] + self.depth[comparable]
        matches = comparable[
            (self.digest[comparable] == self.digest[previous]).all(axis=1)
        ]
        return np.bincount(self.row[matches], minlength=len(self.turns)) - 1

    def ids(self, indices: np.ndarray) -> pa.Array:
        return as_binary(
            self.digest[indices].ravel(), np.full(len(indices), _DIGEST_BYTES)
        )


def _build_partial_nodes(rows: pa.Table) -> pa.Table:
    """Compute a block's partial node aggregates. Its two neighbouring rows identify nodes that span blocks."""
    rows = rows.sort_by("position")
    own_indices = np.flatnonzero(numbers(rows["is_own"]))
    block = rows.take(own_indices)
    lcp = np.append(_Prefixes(rows).shared_with_previous(), -1)[
        own_indices[0] : own_indices[-1] + 2
    ]
    prefixes = _Prefixes(block)
    conv_ids = numbers(block["conv_id"])
    positions = numbers(block["position"])

    lcp_table = SparseTable(np.concatenate([[-1], lcp[1:-1], [-1]]))
    left_bounds = lcp_table.previous_below(prefixes.row, prefixes.depth)
    right_bounds = lcp_table.next_below(prefixes.row + 1, prefixes.depth) - 1
    min_ids = SparseTable(conv_ids).minimum(left_bounds, right_bounds)
    nodes = np.flatnonzero(left_bounds == prefixes.row)
    prefix_to_node = nodes.searchsorted(prefixes.starts[left_bounds] + prefixes.depth)
    first = left_bounds[nodes]
    last = right_bounds[nodes]
    depth = prefixes.depth[nodes]
    starts_in_block = lcp[first] < depth
    parents = nodes - (depth > 0)

    # Each member after a node's first saves the turns it shares with its predecessor, from that node down.
    saved_cumsum = lengths_to_offsets(
        prefixes.size[prefixes.starts + np.maximum(lcp[:-1], 0)]
    )
    leaf_cumsum = lengths_to_offsets(lcp[1:] < prefixes.turns)
    reuse_start = first + starts_in_block
    return pa.table(
        {
            "node_id": prefixes.ids(nodes),
            "parent_id": pc.if_else(depth > 0, prefixes.ids(parents), None),
            "is_cut": ~starts_in_block | (lcp[last + 1] >= depth),
            "ends": as_lists(
                conv_ids,
                np.bincount(
                    prefix_to_node[prefixes.starts + prefixes.turns],
                    minlength=len(nodes),
                ),
            ),
            "depth": depth,
            "conv_id": min_ids[nodes],
            "parent_conv_id": pa.array(min_ids[parents], mask=depth == 0),
            "first": positions[first],
            "last": positions[last],
            "n_children": np.bincount(
                prefix_to_node[parents[starts_in_block & (depth > 0)]],
                minlength=len(nodes),
            ),
            "n_leaves": leaf_cumsum[last + 1] - leaf_cumsum[first],
            "saved_tokens": saved_cumsum[last + 1]
            - saved_cumsum[reuse_start]
            - (last + 1 - reuse_start) * prefixes.size[parents],
        }
    )


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(node_id: bytes, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256(next(chunks)["listed"])
        for chunk in chunks:
            digest.update(b"," + chunk["listed"])
        return {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (hash_node(*group) for group in groupby(rows, itemgetter("node_id")))
    return map(pa.RecordBatch.from_pylist, batched(digests, _DIGESTS_PER_BATCH))


@dataclass(frozen=True)
class Trie:
    """A conversation prefix trie, represented as three DataFrames.

    ``members`` maps each ``conv_id`` to its ``position`` in a sort order that keeps shared prefixes adjacent.

    ``nodes`` has ``node_id``, ``parent_id``, ``depth``, the ``first`` and ``last`` position of the node's
    ``n_convs`` members, the minimum ``conv_id`` of the node and of its parent, ``n_children``, and the
    subtree totals ``n_leaves`` and ``saved_tokens`` (code points that need not be stored or computed again).

    ``endings`` lists the ``conv_ids`` that end at each node, in bounded-size chunks starting at ``first``.
    """

    members: DataFrame
    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the ascending, comma-separated ids ending at each node.

        SHA-256 is sequential, so a node's chunks are streamed through it in order and never all held in memory.
        """
        serialized = project(
            self.endings,
            "node_id",
            "first",
            listed="binary(array_join(conv_ids::array<string>, ','))",
        )
        sorted_chunks = serialized.repartition("node_id").sortWithinPartitions(
            "node_id", "first"
        )
        digests = hint_document_join(
            sorted_chunks.mapInArrow(
                _hash_endings, "node_id binary, ends_sha256 string"
            )
        )
        return derive(
            self.nodes.join(digests, "node_id", "left"),
            ends_sha256="nvl(ends_sha256, sha2('', 256))",
        )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn digests and turn sizes, without shuffling any text."""
    conv_id_expr = f"nvl(bigint(conv_id), {MAX_ID}L)"
    role_expr = "nvl(string(role), '')"
    digest_expr = (
        f"md5(concat(octet_length({role_expr}), ':', {role_expr}, nvl(text, '')))"
    )
    steps = project(
        turns,
        conv_id=conv_id_expr,
        step=f"struct(turn, {digest_expr} AS digest, length({TEXT_EXPR}) AS size)",
    )
    if conversations is not None:
        steps = steps.unionByName(
            project(conversations, conv_id=conv_id_expr), allowMissingColumns=True
        )
    grouped = aggregate(steps, ["conv_id"], steps="sort_array(collect_list(step))")
    return project(
        grouped,
        "conv_id",
        path="unhex(concat_ws('', steps.digest))",
        sizes="steps.size",
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 4096
) -> Trie:
    """Build a trie from (conv_id, turn, role, text) rows, with a node per distinct prefix, including the empty one.

    Two turns are equal if their role and text match, compared by a 128-bit digest of the full text
    regardless of length. ``conversations`` can supply additional ``conv_id`` values that have no turns.
    ``block_rows`` affects performance only, not the result. Each conversation is shuffled as a single
    row of 20 bytes per turn.

    A null role or text is treated as empty, and a null turn sorts first. Duplicate rows count as separate
    turns, and ties on turn are broken by digest. Rows with a null id form one conversation with the maximum
    possible id. Other columns are ignored, and empty input produces no nodes, not even a root.
    """
    sorted_paths = with_row_numbers(
        _build_paths(turns, conversations), "position", 0, ["path", "conv_id"]
    )
    partial_nodes = settle(
        group_with_neighbours(sorted_paths, block_rows).applyInArrow(
            _build_partial_nodes, _PARTIAL_NODE_SCHEMA
        )
    )

    merge_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in _MERGE_AGGREGATIONS.items()
    }
    merged_nodes = settle(
        aggregate(
            partial_nodes.where("is_cut"), ["node_id", "parent_id"], **merge_exprs
        )
    )
    nodes = (
        partial_nodes.where("NOT is_cut")
        .select(merged_nodes.columns)
        .union(merged_nodes)
    )
    nodes = join_skewed(
        nodes,
        project(merged_nodes, parent_id="node_id", least_id="conv_id"),
        ["parent_id"],
        "left",
    )
    nodes = derive(
        nodes,
        parent_conv_id="nvl(least_id, parent_conv_id)",
        n_convs="last - first + 1",
    )
    return Trie(
        sorted_paths.select("position", "conv_id"),
        nodes.select(*merged_nodes.columns, "n_convs"),
        project(
            partial_nodes.where("size(ends) > 0"), "node_id", "first", conv_ids="ends"
        ),
    )
