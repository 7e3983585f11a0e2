import math

import numpy as np
import pytest

from boxreel.llm.embedding_dedup import embedding_components
from boxreel.llm.quantisation import BinaryCoder, learn_rotation, normalize_rows
from boxreel.runtime import create_small_table
from tests.llm.corpus import connected_components
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_embeddings(seed: int, dimensions: int) -> np.ndarray:
    """Generate pairs, one large cluster and many exact duplicates, with cosine similarities on both sides of 0.98."""
    rng = np.random.default_rng(seed)
    centres = normalize_rows(rng.normal(size=(400, dimensions)))[
        [*range(400), *range(400), *[0] * 400]
    ]
    vectors = centres + rng.normal(size=centres.shape) * 0.135 / math.sqrt(dimensions)
    return rng.permutation(np.vstack([vectors, vectors[[5] * 50]])).astype(np.float32)


def test_recall_against_brute_force_with_skewed_clusters(spark, as_if_large):
    vectors = make_clustered_embeddings(0, 48)
    labels = np.arange(len(vectors)) % 7 == 0
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    expected_components = connected_components(
        len(unit_vectors), zip(*np.nonzero(adjacency))
    )
    df = create_small_table(
        spark,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.astype(int).tolist()),
        EMBEDDING_SCHEMA,
    )
    _, n_links, component_ids, is_kept = map(
        np.array, zip(*collect_sorted_rows(embedding_components(df, tile_size=40)))
    )
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum()
    assert all(
        component_id in members
        for component_id, members in zip(component_ids, expected_components)
    )
    assert (
        np.mean(component_ids == [min(members) for members in expected_components])
        >= 0.99
    )
    assert (is_kept == (component_ids == np.arange(len(unit_vectors)))).all()


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [1.0] * 4, 1),
        (3, [1.0, -1.0, -1.0, -1.01], 1),
    ]
    df = create_small_table(spark, rows, EMBEDDING_SCHEMA)
    assert collect_sorted_rows(
        embedding_components(df, threshold=0.5), "vec_id", "n_links"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
    ]
    df = create_small_table(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS high", "4 AS kept"
    )
    expected = [(None, 3, 30, False), *((row[0], 0, row[0], True) for row in rows[:16])]
    assert collect_sorted_rows(embedding_components(df)) == [
        *expected,
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
    ]
    assert embedding_components(df.limit(0)).count() == 0


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(("dimensions", "shift"), [(3, 0), (32, 0), (32, 1), (200, 0)])
def test_index_sized_for_a_billion_rows_maintains_recall_across_distributions(
    dimensions, shift
):
    unit_vectors = normalize_rows(
        make_clustered_embeddings(1, dimensions) + shift / math.sqrt(dimensions)
    )
    codes = BinaryCoder.fit(unit_vectors, 10**9, 0.98, 0.001, 0).substrings(
        unit_vectors
    )
    left, right = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
    assert (codes[left] == codes[right]).any(axis=1).mean() >= 0.98
