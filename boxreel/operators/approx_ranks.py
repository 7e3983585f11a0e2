"""Approximate Spearman correlation matrix for wide tables, with a guaranteed error bound.

Exact pairwise Spearman re-ranks each column for every pair. This module instead replaces each value
with the rank of its quantile bin once and correlates the bin ranks. As vectors, the bin ranks lie
at a small angle to a pair's exact ranks, and the correlation error is at most the sum of the two angles.
The angles are derived from bin counts; pairs whose bound is too large are computed exactly.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, project
from boxreel.operators.correlation import spearman
from boxreel.operators.profiling import approx_quantiles
from boxreel.operators.wide import batches_to_matrices, pairwise_moments

_NUM_QUANTILES = 256
# One bin per edge, which isolates heavily tied values, plus one per interval around the edges.
_NUM_BINS = 2 * (_NUM_QUANTILES + 1) + 1


def _edges(df: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    probabilities = np.linspace(0, 1, _NUM_QUANTILES + 1)
    return [
        np.unique(quantiles)
        for quantiles in approx_quantiles(df, columns, probabilities)
    ]


def _assign_bins(edges: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Return each value's bin index: odd if it equals an edge, even otherwise, and ``_NUM_BINS`` if missing."""
    bins = [
        e.searchsorted(column, "left") + e.searchsorted(column, "right")
        for e, column in zip(edges, matrix.T)
    ]
    return np.where(np.isnan(matrix), _NUM_BINS, np.array(bins).T)


def _count_bins(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each column's bin counts over the rows where each partner is missing; partner ``k`` covers all rows."""
    k = len(edges)
    counts = np.zeros((k + 1, k * (_NUM_BINS + 1)), np.int64)
    for matrix in batches_to_matrices(batches):
        flat_indices = _assign_bins(edges, matrix) + np.arange(k) * (_NUM_BINS + 1)
        for partner, row_selector in enumerate([*np.isnan(matrix).T, slice(None)]):
            np.add.at(counts[partner], flat_indices[row_selector].ravel(), 1)
    counts = counts.reshape(k + 1, k, _NUM_BINS + 1)[:, :, :_NUM_BINS]
    partner, column, bin_ = counts.nonzero()
    yield pa.record_batch(
        {
            "column": column,
            "partner": partner,
            "bin": bin_,
            "n": counts[partner, column, bin_],
        }
    )


def _compute_mid_ranks(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum(-1) - counts / 2 - counts.sum(-1, keepdims=True) / 2


def _compute_max_error_angles(counts: np.ndarray, bin_ranks: np.ndarray) -> np.ndarray:
    """Return the maximum angle between the bin ranks and the exact ranks for each histogram in ``counts``."""
    mid_ranks = _compute_mid_ranks(counts)
    centred = bin_ranks - (counts * bin_ranks).sum(-1, keepdims=True) / np.maximum(
        counts.sum(-1, keepdims=True), 1
    )
    # For bins between edges, the worst case is that all values are distinct.
    within_bin_ss = ((counts**3 - counts) / 12)[:, ::2].sum(-1)
    exact_norm = np.sqrt((counts * mid_ranks**2).sum(-1) + within_bin_ss)
    norms = exact_norm * np.sqrt((counts * centred**2).sum(-1))
    cosine = np.divide(
        (counts * mid_ranks * centred).sum(-1),
        norms,
        out=np.zeros_like(norms),
        where=norms > 0,
    )
    return np.where(exact_norm > 0, np.arccos(np.clip(cosine, -1, 1)), -np.inf)


def _compute_column_rank_stats(k: int, bins: pd.DataFrame) -> pd.DataFrame:
    """Compute one column's bin ranks and maximum error angle per partner. ``bins`` has at most k + 1 rows per bin."""
    counts = np.zeros((k + 1, _NUM_BINS))
    counts[bins["partner"], bins["bin"]] = bins["n"]
    bin_ranks = _compute_mid_ranks(counts[k])
    angles = _compute_max_error_angles(counts[k] - counts[:k], bin_ranks)
    return pd.DataFrame(
        {"column": [bins["column"].iloc[0]], "ranks": [bin_ranks], "angles": [angles]}
    )


def _lookup_bin_ranks(
    edges: list[np.ndarray], ranks: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    return ranks[np.arange(len(edges)), _assign_bins(edges, matrix)]


def _collect_ranks_and_angles(
    df: DataFrame, edges: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranks by (column, bin) and angles by (column, partner). Collects one row per column to the driver."""
    k = len(edges)
    bin_counts = df.mapInArrow(
        partial(_count_bins, edges), "column long, partner long, bin long, n long"
    )
    rank_stats = (
        aggregate(bin_counts, ["column", "partner", "bin"], n="sum(n)")
        .groupBy("column")
        .applyInPandas(
            lambda bins: _compute_column_rank_stats(k, bins),
            "column long, ranks array<double>, angles array<double>",
        )
    )
    ranks = np.full((k, _NUM_BINS + 1), np.nan)
    angles = np.zeros((k, k))
    for row in rank_stats.collect():
        ranks[row.column, :_NUM_BINS], angles[row.column] = row.ranks, row.angles
    return ranks, angles


def approx_spearman(
    df: DataFrame, columns: Sequence[str], max_error: float
) -> DataFrame:
    """Return (col_x, col_y, n, rho) for each pair of distinct columns, using pairwise-complete rows."""
    df = project(df, *columns)
    edges = _edges(df, columns)
    ranks, angles = _collect_ranks_and_angles(df, edges)
    moments = pairwise_moments(df, columns, partial(_lookup_bin_ranks, edges, ranks))
    approx_df = project(
        moments.table.where("col_x != col_y"),
        "col_x",
        "col_y",
        "n",
        rho=moments.r("x", "y"),
    )

    fallback_pairs = [
        (columns[i], columns[j])
        for i, j in np.argwhere(np.triu(angles + angles.T > max_error, 1))
    ]
    if not fallback_pairs:
        return approx_df
    joined_df = approx_df.join(spearman(df, fallback_pairs), ["col_x", "col_y"], "left")
    return project(joined_df, "col_x", "col_y", "n", rho="coalesce(spearman_r, rho)")
