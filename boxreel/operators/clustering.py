"""k-means on standardised columns, with two guarantees that MLlib's implementation does not provide.

The result has exactly ``k`` non-empty clusters, and iteration stops only after an extra pass
confirms that reassigning rows to their nearest centres would barely reduce the cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, project
from boxreel.functions.sql import array_of, is_finite, quoted
from boxreel.operators.wide import batches_to_matrices
from boxreel.runtime import materialize, create_small_table

# A clustering has converged if reassigning every row to its nearest centre leaves at least this fraction of its cost.
_CONVERGENCE_RATIO = 0.998
_MAX_ITERATIONS = 300
_SCHEMA = "cluster int, feature string, n bigint, size bigint, centre double, overall_mean double"


@dataclass(frozen=True)
class _ClusterStats:
    """Statistics from one pass that assigns each row to its nearest centre."""

    sizes: np.ndarray
    means: np.ndarray
    cost: float
    farthest_row: np.ndarray


def _compute_partial_cluster_stats(
    centres: np.ndarray, scale: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's column sums, size and cost per cluster, flattened. Slot 0 also holds the farthest row."""
    origin = centres.mean(axis=0)
    scaled_centres = (centres - origin) * scale
    totals = np.zeros((len(centres), len(scale) + 2))
    farthest = (-1.0, [])
    for matrix in filter(len, batches_to_matrices(batches)):
        scaled = (matrix - origin) * scale
        nearest = (
            np.square(scaled_centres).sum(axis=1) - 2 * scaled @ scaled_centres.T
        ).argmin(axis=1)
        distances = np.square(scaled - scaled_centres[nearest]).sum(axis=1)
        membership = nearest == np.arange(len(centres))[:, None]
        totals += membership @ np.column_stack(
            [matrix, np.ones(len(matrix)), distances]
        )
        farthest = max(farthest, (distances.max(), matrix[distances.argmax()].tolist()))
    farthest_array = pa.array(
        [[farthest[0], *farthest[1]]] + [None] * (totals.size - 1),
        pa.list_(pa.float64()),
    )
    yield pa.record_batch(
        {
            "slot": np.arange(totals.size),
            "total": totals.ravel(),
            "farthest": farthest_array,
        }
    )


def _compute_cluster_stats(
    points: DataFrame, centres: np.ndarray, scale: np.ndarray
) -> _ClusterStats:
    partial_stats = points.mapInArrow(
        partial(_compute_partial_cluster_stats, centres, scale),
        "slot bigint, total double, farthest array<double>",
    )
    rows = sorted(
        aggregate(
            partial_stats, ["slot"], total="sum(total)", farthest="max(farthest)"
        ).collect()
    )
    totals = np.array([row.total for row in rows]).reshape(len(centres), -1)
    sums = totals[:, :-2]
    sizes = totals[:, -2]
    costs = totals[:, -1]
    return _ClusterStats(
        sizes,
        sums / np.maximum(sizes, 1)[:, None],
        costs.sum(),
        np.array(rows[0].farthest[1:]),
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` distinct rows. The input is deduplicated only if the first sample has too few."""
    vectors = points.select(F.array("*").alias("point"))
    for candidates in (vectors, vectors.distinct()):
        sample = candidates.orderBy(F.xxhash64("point", F.lit(seed))).take(10 * k)
        distinct_points = list(dict.fromkeys(tuple(row.point) for row in sample))
        if len(distinct_points) >= k:
            break
    return np.array(distinct_points[:k], dtype=float)


def _compute_scale_factors(points: DataFrame) -> np.ndarray:
    """Return the reciprocal of each column's standard deviation, or zero for a constant column."""
    summary = Summarizer.metrics("std", "min", "max").summary(
        array_to_vector(F.array("*"))
    )
    stddev, minimum, maximum = (
        vector.toArray() for vector in points.select(summary).first()[0]
    )
    return np.divide(1, stddev, out=np.zeros_like(stddev), where=minimum < maximum)


def _run_kmeans(points: DataFrame, centres: np.ndarray) -> _ClusterStats:
    """Run Lloyd's algorithm. An empty cluster is reinitialised at the row farthest from its assigned centre."""
    scale = _compute_scale_factors(points)
    prev_stats = None
    prev_cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        stats = _compute_cluster_stats(points, centres, scale)
        if stats.cost >= _CONVERGENCE_RATIO * prev_cost:
            return prev_stats
        cost_reduction = stats.sizes @ np.square((stats.means - centres) * scale).sum(
            axis=1
        )
        prev_stats = stats
        prev_cost = stats.cost - cost_reduction
        centres = stats.means.copy()
        if not stats.sizes.all():
            centres[stats.sizes.argmin()], prev_cost = stats.farthest_row, np.inf
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")


def compute_cluster_profiles(
    df: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Cluster the complete rows and return each cluster's size and column means.

    Clusters are numbered from 1 by descending size. The result is empty if there are fewer than ``k`` distinct rows.
    """
    is_complete = f"forall({array_of(map(quoted, columns))}, x -> {is_finite('x')})"
    points = materialize(project(df, *columns).where(is_complete))
    centres = _init_centres(points, k, seed)
    if len(centres) < k:
        return create_small_table(df.sparkSession, [], _SCHEMA)

    stats = _run_kmeans(points, centres)
    n = int(stats.sizes.sum())
    overall_means = stats.sizes @ stats.means / n
    profiles = [
        (
            label,
            column,
            n,
            int(stats.sizes[cluster]),
            stats.means[cluster, i],
            overall_means[i],
        )
        for label, cluster in enumerate(
            np.argsort(-stats.sizes, kind="stable"), start=1
        )
        for i, column in enumerate(columns)
    ]
    return create_small_table(df.sparkSession, profiles, _SCHEMA)
