"""Approximate distinct counts, quantiles and frequent values using bounded-size sketches."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import all_not_null, array_of, literal, quoted

# A theta sketch retains the 2**13 smallest hashes: exact up to that cardinality, 1.1% standard error above it.
_THETA_BITS = 13
# A KLL sketch is exact up to this many values. Above that, rank error is within 0.07% at 99% confidence.
_KLL_SIZE = 4096
_TASKS_PER_MERGE = 500


def _aggregate_sketches_two_stage(
    rows: DataFrame, by: Sequence[str], column: str, sketch: str, merge_expr: str
) -> DataFrame:
    """Return the count ``n`` and the ``sketch`` of a column for each group.

    A hot key has a partial sketch from every task, so sketches are merged in buckets before the final merge.
    """
    bucketed_df = derive(rows, _bundle=f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    partial_sketches = aggregate(
        bucketed_df, [*by, "_bundle"], n=f"count({quoted(column)})", sketch=sketch
    )
    return aggregate(partial_sketches, by, n="sum(n)", sketch=merge_expr)


def estimate_distinct_counts(
    rows: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return a column's non-null count ``n`` and distinct count ``estimate`` for each group.

    Unlike Spark's HyperLogLog sketch, a theta sketch gives the same result regardless of row order.
    """
    sketch_expr = f"theta_sketch_agg(xxhash64({quoted(column)}), {_THETA_BITS})"
    merge_expr = f"theta_union_agg(sketch, {_THETA_BITS})"
    sketches = _aggregate_sketches_two_stage(
        rows.where(all_not_null([column])), by, column, sketch_expr, merge_expr
    )
    return project(sketches, *by, "n", estimate="theta_sketch_estimate(sketch)")


def estimate_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return a double column's non-null count ``n`` and ``quantiles`` array (null if ``n`` is 0) for each group.

    Probabilities 0 and 1 give the exact min and max. Other quantiles are randomised and may vary slightly between runs.
    """
    sketch_expr = f"kll_sketch_agg_double({quoted(column)}, {_KLL_SIZE})"
    merge_expr = f"kll_merge_agg_double(sketch, {_KLL_SIZE})"
    quantiles_expr = f"IF(n > 0, kll_sketch_get_quantile_double(sketch, {array_of(map(literal, probabilities))}), NULL)"
    return project(
        _aggregate_sketches_two_stage(rows, by, column, sketch_expr, merge_expr),
        *by,
        "n",
        quantiles=quantiles_expr,
    )


def _find_batch_heavy_hitters(
    top: int, error: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns):
            values, counts = column.drop_null().value_counts().flatten()
            counts = counts.to_numpy()
            top_indices = np.argsort(-counts, kind="stable")[
                : max(top, np.count_nonzero(counts > error * counts.sum()))
            ]
            yield pa.record_batch(
                {
                    "column_name": pa.repeat(name, len(top_indices) + 1),
                    "value": pa.concat_arrays(
                        [values.take(top_indices), pa.nulls(1, values.type)]
                    ),
                    "n": np.append(counts[top_indices], counts.sum()),
                }
            )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], top: int, error: float
) -> DataFrame:
    """Return each column's ``top`` most frequent values as (column_name, rank, value, approx_count, total).

    Each batch emits only its ``top`` values and any whose frequency exceeds ``error``, as in lossy
    counting (Manku and Motwani, 2002). The long tail is never shuffled, and counts are underestimated
    by at most ``error * total``. A null sentinel value holds the batch total, so it sorts first.
    """
    string_df = project(
        rows, **{column: f"string({quoted(column)})" for column in columns}
    )
    candidates = string_df.mapInArrow(
        partial(_find_batch_heavy_hitters, top, error),
        "column_name string, value string, n bigint",
    )
    counts = aggregate(candidates, ["column_name", "value"], approx_count="sum(n)")
    row_number_expr = "row_number() OVER (PARTITION BY column_name ORDER BY approx_count DESC, value NULLS FIRST)"
    top_values = derive(counts, place=row_number_expr).where(F.col("place") <= top + 1)
    ranked_df = derive(
        top_values,
        rank="place - 1",
        total="max(approx_count) OVER (PARTITION BY column_name)",
    )
    return ranked_df.where("rank > 0").select(
        "column_name", "rank", "value", "approx_count", "total"
    )
