"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxreel.llm.documents import MAX_ID
from boxreel.llm.prefix_trie import prefix_trie
from boxreel.llm.sparse_table import SparseTable
from boxreel.runtime import create_small_table
from tests.support import sort_rows, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"
RESULT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def members_by_prefix(conversations: dict[int, tuple]) -> dict[tuple, list[int]]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    return members


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members = members_by_prefix(conversations)
    child_counts = Counter(node[:-1] for node in members if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    rows = []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaf_counts[node] += not child_counts[node]
        if node:
            saved_tokens[node] += (len(ids) - 1) * len(node[-1][1])
            leaf_counts[node[:-1]] += leaf_counts[node]
            saved_tokens[node[:-1]] += saved_tokens[node]
        ends_sha256 = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in ids if conversations[conv_id] == node
            ).encode()
        ).hexdigest()
        parent_id = members[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                child_counts[node],
                leaf_counts[node],
                saved_tokens[node],
                ends_sha256,
            )
        )
    return sort_rows(rows)


def make_skewed_conversations() -> dict[int, tuple]:
    """Generate conversations where a third are identical and the rest branch at every depth."""
    rng = random.Random(0)
    turns = [("user", "hi"), ("user", "é😀"), ("bot", "hi"), ("", ""), ("use", "rhi")]
    random_conversations = [
        tuple(rng.choices(turns, [8, 3, 1, 1, 1], k=rng.randrange(7)))
        for _ in range(400)
    ]
    return dict(
        zip(
            rng.sample(range(-500, 500), 600),
            random_conversations + [tuple(turns[:3])] * 200,
        )
    )


@pytest.mark.parametrize("block_rows", [1, 37, 4096])
def test_matches_brute_force_regardless_of_block_size(spark, as_if_large, block_rows):
    conversations = make_skewed_conversations()
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = create_small_table(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = prefix_trie(
        create_small_table(spark, rows[::-1], TURN_SCHEMA).repartition(3),
        ids_df,
        block_rows,
    )
    assert collect_sorted_rows(
        trie.with_ending_digests(), *RESULT_COLUMNS
    ) == reference_trie(conversations)

    ordered_ids = [conv_id for _, conv_id in collect_sorted_rows(trie.members)]
    node_members = [
        sorted(ordered_ids[first : last + 1])
        for first, last in collect_sorted_rows(trie.nodes, "first", "last")
    ]
    assert sorted(node_members) == sorted(members_by_prefix(conversations).values())


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
        (3, 0, "", None),
    ]
    rows += [
        (3, 1, "a", long_text + "y"),
        (4, 0, "a", "b"),
        (4, 0, "a", "b"),
        (None, 0, "a", "b"),
    ]
    turns_df = create_small_table(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS path", "2 AS position", "3 AS step", "4 AS depth"
    )
    empty_turn, short_turn = ("", ""), ("a", "b")
    conversations = {
        1: (empty_turn, ("a", long_text)),
        2: (empty_turn, ("a", long_text)),
        3: (empty_turn, ("a", long_text + "y")),
    }
    conversations |= {4: (short_turn, short_turn), MAX_ID: (short_turn,)}
    assert collect_sorted_rows(
        prefix_trie(turns_df).with_ending_digests(), *RESULT_COLUMNS
    ) == reference_trie(conversations)
    assert prefix_trie(turns_df.limit(0)).with_ending_digests().count() == 0


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")]
    assert collect_sorted_rows(
        prefix_trie(create_small_table(spark, rows, TURN_SCHEMA)).nodes,
        "depth",
        "n_convs",
    ) == [(0, 2), (1, 2), (2, 2)]


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(0, 6))
def test_sparse_table_matches_linear_scan(unpadded_values, bound):
    values = np.array([-1, *unpadded_values, -1])
    table = SparseTable(values)
    positions = np.arange(len(values))
    below = np.flatnonzero(values < bound)
    assert table.next_below(positions, bound).tolist() == [
        below[below >= pos][0] for pos in positions
    ]
    assert table.previous_below(positions, bound).tolist() == [
        below[below <= pos][-1] for pos in positions
    ]
    first, last = np.triu_indices(len(values))
    assert table.minimum(first, last).tolist() == [
        values[start : end + 1].min() for start, end in zip(first, last)
    ]
