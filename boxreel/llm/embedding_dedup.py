"""Group near-duplicate embeddings: find candidates by learned binary codes, then verify by cosine similarity.

Many near-duplicates of one vector would create an oversized bucket in every hash table. They are
moved into a cluster (the ``crowd`` column), whose members are compared only once. Members within half
the threshold angle of the centroid form its core: by the triangle inequality they all match, so
their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import is_finite
from boxreel.llm.arrays import as_lists, numbers
from boxreel.llm.documents import bind_once
from boxreel.llm.links import (
    DIGEST_COLUMNS,
    group_exact_duplicates,
    find_tile_edges,
    with_components,
)
from boxreel.llm.quantisation import BinaryCoder, normalize_rows
from boxreel.llm.scratch import settle
from boxreel.operators.joins import join_skewed
from boxreel.runtime import materialize_and_measure, write_and_measure

_BUCKET_KEYS = ["label", "dimensions", "hamming_table", "substring"]
# Safety margin for core membership, far larger than any rounding error in a cosine.
_ROUNDING_TOLERANCE = 1e-9


def _to_unit_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix of unit vectors, zero-padded to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < numbers(pc.list_value_length(vectors))[:, None]] = (
        numbers(pc.list_flatten(vectors))
    )
    return normalize_rows(matrix)


def _encode(
    coder: BinaryCoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        substrings = coder.substrings(_to_unit_matrix(batch["vector"], len(coder.mean)))
        yield batch.append_column(
            "code", as_lists(substrings.ravel(), np.full(len(batch), coder.tables))
        )


def _rerank(
    threshold: float, tile: pa.StructScalar, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Match pairs by cosine similarity, skipping those that also collide in an earlier hash table."""

    def get_matrices(name: str) -> Iterator[np.ndarray]:
        return (
            numbers(side.field(name).flatten()).reshape(len(side), -1)
            for side in (left, right)
        )

    left_matrix, right_matrix = (
        normalize_rows(vectors.astype(float)) for vectors in get_matrices("vector")
    )
    is_similar = left_matrix @ right_matrix.T >= threshold
    left_matrix, right_matrix = (
        code[:, : max(tile["hamming_table"].as_py(), 0)]
        for code in get_matrices("code")
    )
    return is_similar & (left_matrix[:, None] != right_matrix).all(axis=2)


def _explode_bucket_entries(encoded: DataFrame, *extra_exprs: str) -> DataFrame:
    explode_expr = "posexplode(code) AS (hamming_table, substring)"
    return encoded.selectExpr(
        "node", "label", "size(vector) AS dimensions", explode_expr, *extra_exprs
    )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def _normalize_vector(vector: str) -> str:
    scaled = bind_once(
        "top",
        f"array_max(transform({vector}, x -> abs(double(x))))",
        f"transform({vector}, x -> x / top)",
    )
    return bind_once(
        "v",
        scaled,
        bind_once("norm", f"sqrt({_dot('v', 'v')})", "transform(v, x -> x / norm)"),
    )


def _cluster_by_pivot(
    encoded: DataFrame, oversized: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors that match the ``pivot`` of an oversized bucket, with their cluster id in ``crowd``.

    Each vector's leader is its smallest matching pivot, and its cluster id is that pivot's own leader.
    """
    candidates = (
        join_skewed(_explode_bucket_entries(encoded), oversized, _BUCKET_KEYS)
        .select("node", "pivot")
        .distinct()
    )
    candidates = settle(
        derive(
            candidates.join(encoded.drop("code"), "node"),
            vector=_normalize_vector("vector"),
        )
    )
    pivots = project(candidates.where("node = pivot"), "pivot", towards="vector")
    matches = join_skewed(candidates, settle(pivots), ["pivot"]).where(
        f"{_dot('vector', 'towards')} >= {threshold}"
    )
    passthrough = {name: f"any_value({name})" for name in ("label", "copies", "vector")}
    members = settle(
        aggregate(
            matches,
            ["node"],
            leader="min(pivot.high)",
            is_pivot="bool_or(node = pivot)",
            **passthrough,
        )
    )
    leaders = project(members.where("is_pivot"), crowd="leader", leader="node.high")
    members = join_skewed(members, settle(leaders), ["leader"])
    sums = aggregate(
        members.selectExpr("crowd", "posexplode(vector)"),
        ["crowd", "pos"],
        total="sum(col)",
    )
    centroids = aggregate(
        sums, ["crowd"], centre="sort_array(collect_list(struct(pos, total))).total"
    )
    with_centroid = join_skewed(
        members,
        settle(derive(centroids, centre=_normalize_vector("centre"))),
        ["crowd"],
    )
    is_core = f"{_dot('vector', 'centre')} > {math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE}"
    return settle(
        project(
            with_centroid,
            "node",
            "label",
            "copies",
            "crowd",
            dimensions="size(vector)",
            is_core=is_core,
        )
    )


def _split_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Partition each bucket by group (``clan``) and hash. Vectors in the same nonzero group need no comparison."""
    bucket_window = f"PARTITION BY {', '.join(_BUCKET_KEYS)}"
    groups = derive(
        aggregate(
            entries,
            [*_BUCKET_KEYS, "clan"],
            n="count(*)",
            parts=f"ceil(count(*) / {tile_size})",
        ),
        first=f"sum(parts) OVER ({bucket_window} ORDER BY clan) - parts",
        partners=f"sum(parts) OVER ({bucket_window}) - IF(clan = 0, 0, parts)",
    )
    return settle(groups.where("partners > IF(clan = 0 AND n = 1, 1, 0)"))


def _build_tiles(
    entries: DataFrame, groups: DataFrame, encoded: DataFrame
) -> DataFrame:
    """Build one tile for each pair of partitions in a bucket that has vectors to compare."""
    replicated = derive(
        join_skewed(entries, groups, [*_BUCKET_KEYS, "clan"]),
        other="explode(sequence(0, partners - 1))",
    )
    other_part_expr = "other + IF(clan != 0 AND other >= first, parts, 0)"
    assignments = project(
        replicated,
        *_BUCKET_KEYS,
        "node",
        part="first + pmod(node.high, parts)",
        other=other_part_expr,
    )
    with_vectors = assignments.join(
        encoded.select("node", "copies", "vector", "code"), "node"
    )
    tiles = aggregate(
        derive(
            with_vectors, lesser="least(part, other)", greater="greatest(part, other)"
        ),
        [*_BUCKET_KEYS, "lesser", "greater"],
        members="sort_array(collect_list(struct(part, node, copies, vector, code)))",
        split="int(count_if(part < other))",
    )
    return tiles.where("lesser = greater OR split BETWEEN 1 AND size(members) - 1")


def _find_edges(encoded: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    compare = partial(_rerank, threshold)
    bucket_sizes = aggregate(
        _explode_bucket_entries(encoded),
        _BUCKET_KEYS,
        n="count(*)",
        high="min(node.high)",
    )
    shared_buckets, metrics = write_and_measure(
        settle, bucket_sizes.where("n > 1"), overfull=f"count_if(n > {tile_size})"
    )
    if not metrics["overfull"]:
        unsplit_buckets = project(
            shared_buckets,
            *_BUCKET_KEYS,
            clan="0L",
            first="0L",
            parts="1L",
            partners="1L",
        )
        return find_tile_edges(
            _build_tiles(
                _explode_bucket_entries(encoded, "0L AS clan"), unsplit_buckets, encoded
            ),
            compare,
        )
    oversized = shared_buckets.where(f"n > {tile_size}").join(
        project(encoded, "high", pivot="node"), "high"
    )
    members = _cluster_by_pivot(encoded, settle(oversized), threshold)
    table_entries = _explode_bucket_entries(
        encoded.join(members.select("node", "crowd"), "node", "left"),
        "nvl(crowd, 0) AS clan",
    )
    cluster_entries = derive(
        members, hamming_table="-1", substring="crowd", clan="bigint(is_core)"
    ).select(table_entries.columns)
    entries = settle(
        join_skewed(table_entries, shared_buckets, _BUCKET_KEYS, "semi").unionByName(
            cluster_entries
        )
    )
    tile_edges = find_tile_edges(
        _build_tiles(entries, _split_buckets(entries, tile_size), encoded), compare
    )
    cores = members.where("is_core")
    core_counts = join_skewed(
        cores,
        settle(aggregate(cores, ["crowd"], root="min(node)", total="sum(copies)")),
        ["crowd"],
    )
    return tile_edges.union(
        project(core_counts, "node", "root", links="total - copies")
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 0.001,
    sample_rows: int = 10_000,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. There are no false positives. The false negative rate is about
    ``miss_rate`` at the threshold and lower for more similar pairs. The codes are trained on about
    ``sample_rows`` distinct vectors, never more than twice that, and every row is indexed.

    A row is never linked if its label is null or its vector is null, empty, zero, or contains a null
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each
    other. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    is_valid = f"label IS NOT NULL AND forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    digest = {
        name: f"IF({is_valid}, xxhash64('{name}', label, embedding), NULL)"
        for name in DIGEST_COLUMNS
    }
    rows = project(
        embeddings, "label", id="bigint(vec_id)", vector="embedding", **digest
    )
    deduplicated, metrics = materialize_and_measure(
        group_exact_duplicates(rows, "label", "vector"),
        vectors="count(*)",
        dimensions="max(size(vector))",
    )
    sample = (
        deduplicated.where(f"pmod(low, {metrics['vectors'] or 1}L) < {sample_rows}")
        .limit(2 * sample_rows)
        .toArrow()
    )
    vectors = _to_unit_matrix(
        sample.sort_by("low")["vector"], metrics["dimensions"] or 1
    )
    vectors = vectors if len(vectors) else np.eye(1, vectors.shape[1])
    coder = BinaryCoder.fit(vectors, metrics["vectors"], threshold, miss_rate, seed)
    encoded_schema = StructType(
        [*deduplicated.schema, StructField("code", ArrayType(LongType()))]
    )
    encoded = settle(deduplicated.mapInArrow(partial(_encode, coder), encoded_schema))
    edges = _find_edges(encoded, threshold, tile_size)
    result = with_components(
        settle(rows.select("id", *DIGEST_COLUMNS)), deduplicated, edges
    )
    return project(
        result,
        vec_id="id",
        n_links="n_links",
        component_id="component_id",
        kept="id <=> component_id",
    )
