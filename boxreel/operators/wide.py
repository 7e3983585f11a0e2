"""Statistics for wide tables of numeric columns.

A hundred columns form thousands of pairs, too many for one aggregate per pair. Instead, each task reduces
its Arrow batches with matrix products, and Spark merges one small row per pair and task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.functions.sql import array_of, literal, quoted
from boxreel.operators.moments import Moments
from boxreel.runtime import create_small_table

Transform = Callable[[np.ndarray], np.ndarray]

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11
# A centred sum below this fraction of the raw sum has lost too much precision to be reliable.
_CANCELLATION_THRESHOLD = 1e-4
_PAIR_COLUMNS = "i long, j long, n long, mean_0 double, mean_1 double, cross_0_0 double, cross_0_1 double, cross_1_1 double"


def batches_to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each batch as a rows-by-columns matrix, replacing null and infinite values with NaN."""
    for batch in batches:
        matrix = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            dtype=float,
        ).T
        matrix[np.isinf(matrix)] = np.nan
        yield matrix


def _drop_incomplete_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix[~np.isnan(matrix).any(axis=1)]


def _median_or_zero(column: np.ndarray) -> float:
    valid_values = column[~np.isnan(column)]
    return np.median(valid_values) if len(valid_values) else 0.0


class _PairSums(NamedTuple):
    """Square matrices where [i, j] holds the count and column i's moments over rows with both columns non-null."""

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_PairSums":
        is_valid = ~np.isnan(matrix)
        medians = np.array([_median_or_zero(column) for column in matrix.T])
        shifted = np.where(is_valid, matrix - medians, 0)
        mask = is_valid.astype(float)
        n = mask.T @ mask
        raw_sum_squares = np.square(shifted).T @ mask
        offset = shifted.T @ mask / np.maximum(n, 1)
        sums = cls(
            n,
            medians[:, None] + offset,
            raw_sum_squares - n * offset**2,
            shifted.T @ shifted - n * offset * offset.T,
        )
        # Recompute pairs affected by catastrophic cancellation, which occurs when their rows are far from the median.
        for i, j in zip(
            *np.nonzero(sums.square < _CANCELLATION_THRESHOLD * raw_sum_squares)
        ):
            x, y = matrix[:, [i, j]][is_valid[:, i] & is_valid[:, j]].T
            dx, dy = x - x[0], y - y[0]
            sums.mean[i, j] = x[0] + dx.mean()
            dx, dy = dx - dx.mean(), dy - dy.mean()
            sums.square[i, j] = dx @ dx
            sums.cross[i, j] = sums.cross[j, i] = dx @ dy
        return sums

    def merged(self, other: "_PairSums") -> "_PairSums":
        """Merge two partial aggregates using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _PairSums(
            n,
            np.where(self.n > 0, self.mean + weight * delta, other.mean),
            self.square + other.square + self.n * weight * delta**2,
            self.cross + other.cross + self.n * weight * delta * delta.T,
        )

    def as_batch(self) -> pa.RecordBatch:
        i, j = np.triu_indices(len(self.n))
        means = {"mean_0": self.mean[i, j], "mean_1": self.mean[j, i]}
        cross_products = {
            "cross_0_0": self.square[i, j],
            "cross_0_1": self.cross[i, j],
            "cross_1_1": self.square[j, i],
        }
        return pa.record_batch(
            {
                "i": i,
                "j": j,
                "n": self.n[i, j].astype(np.int64),
                **means,
                **cross_products,
            }
        )


def _compute_partition_sums(
    transform: Transform | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_sums = (
        _PairSums.of(transform(matrix) if transform else matrix)
        for matrix in batches_to_matrices(batches)
    )
    if first := next(batch_sums, None):
        yield reduce(_PairSums.merged, batch_sums, first).as_batch()


def pairwise_moments(
    rows: DataFrame, columns: Sequence[str], transform: Transform | None = None
) -> Moments:
    """Compute the moments of ``x`` and ``y`` for each pair (col_x, col_y), using pairwise-complete rows.

    Pairs are unordered, include self-pairs, and follow the order of ``columns``.
    If given, ``transform`` is applied to each batch's matrix first.
    """
    partition_sums = rows.select(*map(quoted, columns)).mapInArrow(
        partial(_compute_partition_sums, transform), _PAIR_COLUMNS
    )
    all_pairs = rows.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id AS i", f"explode(sequence(id, {len(columns) - 1})) AS j", "0L AS n"
    )
    pooled = Moments(
        partition_sums.unionByName(all_pairs, allowMissingColumns=True), ("x", "y")
    ).pooled(["i", "j"])
    names = array_of(map(literal, columns))
    labelled_df = derive(pooled.table, col_x=f"{names}[i]", col_y=f"{names}[j]")
    return Moments(labelled_df, pooled.columns, ("col_x", "col_y"))


def _solve_least_squares(
    n: int, means: np.ndarray, cross_products: np.ndarray
) -> list[tuple[float, float]]:
    """Return (estimate, standard error) pairs, intercept first. The response must be last in the input moments.

    Returns an empty list if the predictors are collinear or there are too few rows.
    """
    x_means = means[:-1]
    sxx = cross_products[:-1, :-1]
    sxy = cross_products[:-1, -1]
    scale = np.sqrt(np.outer(sxx.diagonal(), sxx.diagonal()))
    eigenvalues, eigenvectors = np.linalg.eigh(sxx / scale)
    if n <= len(means) or (eigenvalues <= _SINGULARITY_TOLERANCE).any():
        return []
    inverse = (eigenvectors / eigenvalues) @ eigenvectors.T / scale
    slopes = inverse @ sxy
    slopes += inverse @ (sxy - sxx @ slopes)
    residual_variance = max(cross_products[-1, -1] - slopes @ sxy, 0) / (n - len(means))
    std_errors = np.sqrt(
        residual_variance
        * np.append(1 / n + x_means @ inverse @ x_means, inverse.diagonal())
    )
    return list(zip(np.append(means[-1] - slopes @ x_means, slopes), std_errors))


def wide_least_squares(
    rows: DataFrame, response: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit a single OLS model on the complete rows and return (term, n, estimate, std_error, t).

    Constant predictors are excluded and get null estimates. All estimates are null if the remaining predictors
    are collinear or there are too few rows. Only the moments, one row per pair, are collected to the driver.
    """
    names = [*predictors, response]
    n, means, cross_products = (
        0,
        np.zeros(len(names)),
        np.zeros((len(names), len(names))),
    )
    for pair in (
        pairwise_moments(rows, names, _drop_incomplete_rows)
        .table.where("n > 0")
        .collect()
    ):
        n, means[pair.i] = pair.n, pair.mean_0
        cross_products[pair.i, pair.j] = cross_products[pair.j, pair.i] = pair.cross_0_1

    non_constant_indices = np.flatnonzero(cross_products.diagonal()[:-1] > 0)
    model_indices = np.append(non_constant_indices, len(predictors))
    fitted_terms = ["intercept", *(predictors[i] for i in non_constant_indices)]
    estimates = dict(
        zip(
            fitted_terms,
            _solve_least_squares(
                n,
                means[model_indices],
                cross_products[np.ix_(model_indices, model_indices)],
            ),
        )
    )
    terms = [
        (term, n, *estimates.get(term, (None, None)))
        for term in ["intercept", *predictors]
    ]
    coefficients = create_small_table(
        rows.sparkSession,
        terms,
        "term string, n bigint, estimate double, std_error double",
    )
    return derive(coefficients, t="try_divide(estimate, std_error)")
