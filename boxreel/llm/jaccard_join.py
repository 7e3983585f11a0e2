"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Prune documents with too many tokens that occur nowhere else. A prefix filter first checks their
   smallest hashes (Wang, Li and Feng, 2012), then all tokens of the remaining distinct sets are checked.
2. Partition similar sets into groups of bounded size and find the edges within each group. The matrix
   holds each group's token union. It is sparse: a set probes only the columns of its rarest tokens.
3. A set's overlap with a union is an upper bound on its overlap with every member, so a group's
   members are compared only with the sets whose bound reaches the threshold.

A large family of near duplicates fills many core groups, each a single connected component. Cores
are first linked to one hub, and groups known to be connected are never compared. The cost therefore
scales with the family's size rather than its pair count, and no edge that could change a component is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.llm.arrays import (
    get_byte_buffer,
    numbers,
    lengths_to_offsets,
    mix64,
    count_values,
)
from boxreel.llm.blocks import Blocks, Columns, Inbox, expand_rows, document_schema
from boxreel.llm.documents import (
    ORDERING_ID_EXPR,
    TEXT_EXPR,
    hint_document_join,
    texts,
    wrap_rows,
)
from boxreel.llm.links import DIGEST_COLUMNS, group_exact_duplicates, with_components
from boxreel.llm.scratch import settle
from boxreel.llm.shingles import shingle_sets
from boxreel.llm.token_groups import MIN_WEIGHT, GroupMatcher, ceil_fraction
from boxreel.operators.joins import KeySpread, join_skewed
from boxreel.runtime import write_and_measure

_BLOCK_BYTES = 12 << 20
_GROUP_SIZE = 1024
# Per-row batch limits for a group: number of partner groups, and query weight as a multiple of its capacity.
_PARTNERS_AT_ONCE, _CAPACITIES_AT_ONCE = 1024, 8
_PROFILE_FIELDS = {"high": "bigint", "low": "bigint", "tokens": "binary"}
_ASSIGNMENT_FIELDS = {"family": "bigint", "kin": "bigint", "tokens": "binary"}
_EDGES_SCHEMA = "group bigint, links array<array<bigint>>"
_GROUP_SCHEMA = f"""{_EDGES_SCHEMA}, is_core boolean, members binary,
    token_union array<bigint>, probes array<bigint>, columns array<bigint>"""


def _get_token_frequencies(tokens: list[np.ndarray], block: Inbox) -> list[np.ndarray]:
    totals = numbers(block.open("total")["total"])[
        np.unique(np.concatenate(tokens), return_inverse=True)[1]
    ]
    return np.split(totals, lengths_to_offsets([*map(len, tokens)])[1:-1])


def _decode_sets(sets: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = get_byte_buffer(sets["text"])
    return np.split(data.view(np.int64), offsets[1:-1] // 8)


def _count_tokens(sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return count_values(get_byte_buffer(sets["text"])[0].view(np.int64))


def _build_set_columns(
    batch: pa.RecordBatch,
    sets: list[np.ndarray],
    fields: dict[str, str],
    results: Iterator[tuple],
) -> Columns:
    columns = zip(*(values or [None] * len(fields) for values in results))
    passthrough = dict(zip(batch.column_names, batch.columns))
    return {
        **passthrough,
        "id": batch["doc_id"],
        "size": [*map(len, sets)],
        **dict(zip(fields, map(list, columns))),
    }


def _build_set_schema(df: DataFrame, extra_fields: dict[str, str]) -> str:
    return document_schema(
        df.drop("doc_id"), id="bigint", size="bigint", **extra_fields
    )


@dataclass(frozen=True)
class _CandidateFilter:
    """Selects the sets of ``width``-word shingles that could match at ``threshold`` and assigns their grouping keys."""

    width: int
    threshold: Fraction
    capacity: int

    @staticmethod
    def _margin(size: int) -> int:
        return math.ceil(size / 10) + 8

    def _prefix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the smallest tokens, rehashed to distribute them across all shards."""
        length = (
            len(tokens)
            - ceil_fraction(self.threshold, len(tokens))
            + self._margin(len(tokens))
        )
        return mix64(tokens[:length].view(np.uint64)).view(np.int64)

    def count_prefixes(
        self, documents: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        return count_values(
            np.concatenate(
                [
                    self._prefix(tokens)
                    for tokens in shingle_sets(documents["text"], self.width)
                ]
            )
        )

    def _profile(self, tokens: np.ndarray, frequencies: np.ndarray) -> tuple:
        """Return the set's digest and tokens, or an empty tuple if the prefix filter prunes it.

        A prefix contains the first ``_margin`` shared tokens, and no matching set is smaller than the minimum overlap.
        """
        min_overlap = ceil_fraction(self.threshold, len(tokens))
        if not len(tokens) or np.count_nonzero(frequencies > 1) < min(
            min_overlap, self._margin(min_overlap)
        ):
            return ()
        return (
            *np.frombuffer(xxhash.xxh3_128_digest(tokens), np.int64),
            tokens.tobytes(),
        )

    def profiles(self, documents: pa.RecordBatch, block: Inbox) -> Columns:
        """Return each document's set size, plus its digest and tokens if it passes the prefix filter."""
        sets = list(shingle_sets(documents["text"], self.width))
        frequencies = _get_token_frequencies(
            [self._prefix(tokens) for tokens in sets], block
        )
        return _build_set_columns(
            documents, sets, _PROFILE_FIELDS, map(self._profile, sets, frequencies)
        )

    def _placing(self, tokens: np.ndarray, frequencies: np.ndarray) -> tuple:
        """Return the set's grouping keys and shared tokens, or an empty tuple if too few tokens are shared.

        ``family`` is the smallest token of near-median frequency. ``kin`` is the smallest token rare
        enough for all sets containing it to fit in one group.
        """
        rarest_first = np.argsort(frequencies, kind="stable")[
            np.count_nonzero(frequencies == 1) :
        ]
        if len(rarest_first) < ceil_fraction(self.threshold, len(tokens)):
            return ()
        shared_tokens = tokens[rarest_first]
        counts = frequencies[rarest_first]
        typical_tokens = shared_tokens[
            np.abs(np.log2(counts / counts[len(counts) // 2])) < 1
        ]
        rare_tokens = shared_tokens[
            counts <= self.capacity // max(len(tokens), MIN_WEIGHT)
        ]
        return (
            typical_tokens.min(),
            rare_tokens.min() if len(rare_tokens) else None,
            shared_tokens.tobytes(),
        )

    def placings(self, batch: pa.RecordBatch, block: Inbox) -> Columns:
        """Return the grouping keys and shared tokens, rarest first, of each set with enough shared tokens."""
        sets = _decode_sets(batch)
        return _build_set_columns(
            batch,
            sets,
            _ASSIGNMENT_FIELDS,
            map(self._placing, sets, _get_token_frequencies(sets, block)),
        )


def _group_candidate_sets(
    distinct_sets: DataFrame, candidate_filter: _CandidateFilter
) -> DataFrame:
    """Collect one row of ``sets`` per ``family``, splitting oversized families by the ``kin`` key."""
    df = project(distinct_sets, "high", doc_id="node.id", text="tokens")
    blocks = Blocks(df, _BLOCK_BYTES, least_bytes=_BLOCK_BYTES // 4)
    assignments = blocks.in_blocks(
        candidate_filter.placings,
        _build_set_schema(df, _ASSIGNMENT_FIELDS),
        blocks.totals(_count_tokens),
    )
    sets = settle(assignments.where("family IS NOT NULL"))
    partition_counts = aggregate(
        sets,
        ["family"],
        parts=f"ceil(sum(greatest(size, {MIN_WEIGHT})) / {candidate_filter.capacity})",
    )
    partitioned = join_skewed(
        sets, settle(partition_counts.where("parts > 1")), ["family"], "left"
    )
    partitioned = derive(partitioned, part="pmod(nvl(kin, high), nvl(parts, 1))")
    return aggregate(
        partitioned,
        ["family", "part"],
        sets="sort_array(collect_list(struct(id, high, size, tokens)))",
    )


def _probe_groups(
    groups: DataFrame, probes: DataFrame, columns: DataFrame, matcher: GroupMatcher
) -> DataFrame:
    """Find cross-group edges by joining ``probes`` to the matrix ``columns`` of groups with a different ``label``."""

    def batch_and_join_groups(
        df: DataFrame, weight: str, limit: int, group_cols: list[str], **aggs: str
    ) -> DataFrame:
        batch_id_expr = f"sum({weight}) OVER (PARTITION BY group ORDER BY xxhash64(*) ROWS UNBOUNDED PRECEDING) DIV {limit}"
        batches = aggregate(derive(df, turn=batch_id_expr), ["group", "turn"], **aggs)
        return batches.join(groups.select("group", *group_cols).hint("merge"), "group")

    # Size estimates do not account for explode(), so hint a sort-merge join to prevent a broadcast.
    joined = join_skewed(
        probes,
        columns.hint("merge"),
        ["token"],
        spread=KeySpread.measure(probes, ["token"]),
    )
    token_matches = project(
        joined.where("label != opened_label"),
        "group",
        "token",
        opened="explode(holders)",
    )
    group_pairs = aggregate(
        token_matches, ["group", "opened"], tokens="sort_array(collect_list(token))"
    )
    probe_batches = batch_and_join_groups(
        group_pairs,
        "1",
        _PARTNERS_AT_ONCE,
        ["members"],
        partners="collect_list(struct(opened, tokens))",
    )
    queries = expand_rows(
        probe_batches, matcher.ask, "group bigint, queries binary, weight bigint"
    )
    limit = _CAPACITIES_AT_ONCE * matcher.capacity
    group_cols = ["token_union", "members"]
    query_batches = batch_and_join_groups(
        queries, "weight", limit, group_cols, queries="collect_list(queries)"
    )
    return settle(expand_rows(query_batches, matcher.answer, _EDGES_SCHEMA))


def _find_edges(grouped_sets: DataFrame, matcher: GroupMatcher) -> DataFrame:
    """Return enough (node, root) edges to span every connected component."""
    groups, metrics = write_and_measure(
        settle,
        expand_rows(grouped_sets, matcher.form, _GROUP_SCHEMA),
        cores="count_if(is_core)",
    )
    edge_dfs = [groups]
    labelled = derive(groups, label="group")

    def explode_tokens(df: DataFrame, column: str) -> DataFrame:
        return project(df, "group", "label", token=f"explode({column})")

    if metrics["cores"] > 2:
        cores = labelled.where("is_core")
        hubs = aggregate(
            explode_tokens(cores, "columns"),
            ["token"],
            opened_label="min(group)",
            holders="array(min(group))",
        )
        edge_dfs.append(
            _probe_groups(groups, explode_tokens(cores, "probes"), hubs, matcher)
        )
        # A core's group id is its root's digest, and every root in a hub's edges is connected to that hub.
        hub_cores = project(
            edge_dfs[-1],
            hub="group",
            core="explode(flatten(transform(links, l -> array(l[1], l[3]))))",
        )
        labels = aggregate(hub_cores, ["core"], hub="min(hub)").withColumnRenamed(
            "core", "group"
        )
        labelled = derive(
            join_skewed(groups, settle(labels), ["group"], "left"),
            label="nvl(hub, group)",
        )
    columns = aggregate(
        explode_tokens(labelled, "columns"),
        ["token", "label"],
        holders="collect_list(group)",
    )
    edge_dfs.append(
        _probe_groups(
            groups,
            explode_tokens(labelled, "probes"),
            columns.withColumnRenamed("label", "opened_label"),
            matcher,
        )
    )
    edges = union_all(project(df, link="explode(links)") for df in edge_dfs)
    node_expr = "named_struct('id', link[{}], 'high', link[{}])".format
    return project(edges, node=node_expr(0, 1), root=node_expr(2, 3))


def _find_components(
    df: DataFrame, width: int, threshold: float, group_size: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    candidate_filter = _CandidateFilter(
        width, Fraction(threshold).limit_denominator(10**6), group_size * MIN_WEIGHT
    )
    blocks = Blocks(df, _BLOCK_BYTES)
    frequencies = blocks.totals(candidate_filter.count_prefixes)
    profiles = settle(
        blocks.in_blocks(
            candidate_filter.profiles,
            _build_set_schema(df, _PROFILE_FIELDS),
            frequencies,
        )
    )
    distinct_sets = settle(group_exact_duplicates(profiles, "tokens"))
    edges = _find_edges(
        _group_candidate_sets(distinct_sets, candidate_filter),
        GroupMatcher(candidate_filter.threshold, candidate_filter.capacity),
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)", "1L AS links"
    )
    return with_components(
        profiles.drop("tokens"), distinct_sets, symmetric_edges
    ).drop("n_links", *DIGEST_COLUMNS)


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_size: int = _GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased;
    a shorter text forms one shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``, and the components are exact. A group holds about ``group_size`` documents, or
    fewer if they are long; this affects performance only, never the result.

    A null text or one without words has no shingles and matches nothing. Long texts are not
    truncated. Duplicate rows match each other. Null ids sort last, so a component's id is null only
    if all of its ids are. Rows that share an id are still separate documents. Other columns are
    ignored, and empty input produces empty output.
    """
    result = _find_components(texts(docs), width, threshold, group_size)
    return project(result, doc_id="id", n_shingles="size", component_id="component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum id of each component in ``jaccard_components``.

    Rows are returned unchanged. If several have the same id and text, only one is kept.
    """
    key_exprs = {"ordering_id": ORDERING_ID_EXPR, "digest": f"xxhash64({TEXT_EXPR})"}
    components = _find_components(
        derive(texts(docs), **key_exprs), width, threshold, _GROUP_SIZE
    )
    duplicates = hint_document_join(
        settle(components.where("NOT id <=> component_id").select(*key_exprs))
    )
    return (
        wrap_rows(docs, **key_exprs)
        .dropDuplicates([*key_exprs])
        .join(duplicates, [*key_exprs], "anti")
        .select("row.*")
    )
