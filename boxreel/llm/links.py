"""Compute each row's degree and connected component from pairwise comparisons in tiles of bounded size.

Exact duplicates are grouped and compared once. Instead of emitting pairs, a tile emits one row per
matched member, with its match count in that tile and one member it is connected to. The output for
a million near duplicates therefore scales with the number of tiles rather than the number of pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.llm.arrays import numbers
from boxreel.llm.documents import MAX_ID
from boxreel.llm.scratch import settle
from boxreel.operators.components import find_connected_components
from boxreel.operators.joins import join_skewed

# The two halves of the 128-bit digest that identifies exact duplicates.
DIGEST_COLUMNS = ["high", "low"]
_NODE_TYPE = "struct<id: bigint, high: bigint>"

# Takes a tile and two arrays of its members, and returns the pairwise match matrix between them.
Comparison = Callable[[pa.StructScalar, pa.StructArray, pa.StructArray], np.ndarray]


def group_exact_duplicates(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per digest with its ``node`` (sortable by minimum ``id``), ``copies`` count and shared payload."""
    return aggregate(
        df.where("high IS NOT NULL"),
        DIGEST_COLUMNS,
        node=f"named_struct('id', nvl(min(id), {MAX_ID}L), 'high', high)",
        copies="count(*)",
        **{name: f"any_value({name}, true)" for name in payload_cols},
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges of one tile."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_members = batch["members"].flatten()
        copies = numbers(all_members.field("copies"))
        offset = 0
        degrees = np.zeros(len(all_members), np.int64)
        roots = np.zeros(len(all_members), np.int64)
        for tile in batch.to_struct_array():
            members = tile["members"].values
            split = tile["split"].as_py()
            adjacency = compare(tile, members[: split or None], members[split:])
            left, right = np.nonzero(adjacency if split else np.triu(adjacency, 1))
            if len(left):
                right = right + split
                np.add.at(degrees, offset + left, copies[offset + right])
                np.add.at(degrees, offset + right, copies[offset + left])
                roots[offset : offset + len(members)] = offset + find_component_roots(
                    left, right, len(members)
                )
            offset += len(members)
        matched = np.flatnonzero(degrees)
        nodes = all_members.field("node")
        yield pa.record_batch(
            {
                "node": nodes.take(matched),
                "root": nodes.take(roots[matched]),
                "links": degrees[matched],
            }
        )


def find_tile_edges(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Compare the first ``split`` of each tile's ``members`` with the rest, or all pairs if ``split`` is 0.

    Members have ``node`` and ``copies`` fields. Each pair must be matched in only one tile.
    """
    edges = tiles.mapInArrow(
        partial(_compare_tiles, compare),
        f"node {_NODE_TYPE}, root {_NODE_TYPE}, links bigint",
    )
    return settle(aggregate(edges, ["node", "root"], links="sum(links)"))


def with_components(
    df: DataFrame, duplicate_groups: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``n_links``, the row's degree, and ``component_id``, the minimum ``id`` in its connected component."""
    node_dfs = [
        project(duplicate_groups, "node", "low", links="copies - 1"),
        edges.select("node", "links"),
        find_connected_components(project(edges, a="node", b="root")),
    ]
    node_stats = aggregate(
        union_all(node_dfs, allow_missing=True),
        ["node"],
        high="node.high",
        low="max(low)",
        n_links="sum(links)",
        component_id=f"nullif(nvl(min(root.id), node.id), {MAX_ID}L)",
    )
    joined = join_skewed(
        df, settle(node_stats.where("n_links > 0").drop("node")), DIGEST_COLUMNS, "left"
    )
    return derive(
        joined, n_links="nvl(n_links, 0)", component_id="nvl(component_id, id)"
    )
