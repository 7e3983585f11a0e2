"""Row numbers, running totals, lags and quantiles over a global sort order.

A window over a whole table or a large group runs in one task. These operators instead range-partition
the data, process each partition separately, and pass a small boundary row to the next. The partitions
are materialized first, because Spark determines their bounds by sampling.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import ColumnOrName, all_not_null, array_of, literal, quoted
from boxreel.runtime import materialize_and_measure

# monotonically_increasing_id stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33
_INLINED_RANGES, _BROADCAST_RANGES = 32, 1_000_000


def _materialize_with_range_id(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with its partition ID in ``_range``, and return it with the number of ranges."""
    partitioned_df = derive(df, _range="spark_partition_id()")
    partitioned_df, metrics = materialize_and_measure(
        partitioned_df, ranges="nvl(max(_range), 0) + 1"
    )
    return partitioned_df, metrics["ranges"]


def _compute_range_offsets(partitioned_df: DataFrame, weight: str) -> DataFrame:
    """Compute ``_earlier``, the total ``weight`` of preceding ranges. A single task processes one row per range."""
    sizes_df = aggregate(partitioned_df, ["_range"], _size=f"sum({weight})").coalesce(1)
    return project(
        sizes_df,
        "_range",
        _earlier="sum(_size) OVER (PARTITION BY _range < 0 ORDER BY _range) - _size",
    )


def _with_row_offsets(partitioned_df: DataFrame, num_ranges: int) -> DataFrame:
    """Add ``_earlier``, the row count of preceding ranges. Offsets are inlined if there are few, otherwise joined."""
    if num_ranges > _INLINED_RANGES:
        offsets = _compute_range_offsets(partitioned_df, "1")
        return partitioned_df.join(
            offsets.hint("broadcast") if num_ranges <= _BROADCAST_RANGES else offsets,
            "_range",
        )
    row_counts = (
        dict(partitioned_df.groupBy("_range").count().collect())
        if num_ranges > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(range_id, 0) for range_id in range(num_ranges - 1)), initial=0
    )
    return derive(
        partitioned_df,
        _earlier=f"{array_of(f'{offset}L' for offset in offsets)}[_range]",
    )


def _prepend_boundary_rows(
    boundary_df: DataFrame, partitioned_df: DataFrame, num_ranges: int
) -> DataFrame:
    """Colocate each range with its boundary rows in its own partition. Sorting by ``_own`` puts boundary rows first."""
    combined_df = derive(partitioned_df, _own="true").unionByName(
        derive(boundary_df, _own="false"), allowMissingColumns=True
    )
    return combined_df.repartitionById(num_ranges, "_range")


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    start: int = 1,
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add consecutive row numbers from ``start``. Without ``order``, no shuffle is needed.

    The numbering is materialized in a scratch table, so it is stable across later reads and retries.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df, num_ranges = _materialize_with_range_id(
        derive(df, _place=f"monotonically_increasing_id() % {1 << _ROW_BITS}")
    )
    row_number = F.expr(f"{start} + _earlier + _place")
    return (
        _with_row_offsets(partitioned_df, num_ranges)
        .withColumn(output_column, row_number)
        .drop("_range", "_place", "_earlier")
    )


def with_running_totals(
    counts_df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of the count ``n`` over all preceding rows. Sort keys must be unique.

    With ``by``, sums are computed within each group, and the group's ``total`` is also added.
    """
    partitioned_df, num_ranges = _materialize_with_range_id(
        counts_df.repartitionByRange(*by, *order)
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_columns = {"before": F.sum("n").over(running_window) - F.col("n")}
    if by:
        group_window = Window.partitionBy(*by)
        preceding_window = group_window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        boundary_df = aggregate(
            partitioned_df, [*by, "_range"], _size="sum(n)"
        ).withColumns(
            {
                "n": F.sum("_size").over(preceding_window),
                "total": F.sum("_size").over(group_window),
            }
        )
        new_columns["total"] = F.max("total").over(running_window)
    else:
        boundary_df = _compute_range_offsets(partitioned_df, "n").withColumnRenamed(
            "_earlier", "n"
        )
    return (
        _prepend_boundary_rows(boundary_df, partitioned_df, num_ranges)
        .withColumns(new_columns)
        .where("_own")
        .select(*counts_df.columns, *new_columns)
    )


def with_lag(df: DataFrame, column: str, order: str, by: Sequence[str]) -> DataFrame:
    """Add ``previous``, the value of ``column`` in the preceding row. ``order`` must be unique within each group."""
    partitioned_df, num_ranges = _materialize_with_range_id(
        df.repartitionByRange(*by, order)
    )
    last_values_df = partitioned_df.groupBy(*by, "_range").agg(
        F.max_by(column, order).alias(column)
    )
    boundary_df = last_values_df.withColumn(
        column, F.lag(column).over(Window.partitionBy(*by).orderBy("_range"))
    )
    previous = F.lag(column).over(
        Window.partitionBy("_range", *by).orderBy("_own", order)
    )
    return (
        _prepend_boundary_rows(boundary_df, partitioned_df, num_ranges)
        .withColumn("previous", previous)
        .where("_own")
        .drop("_range", "_own")
    )


def quantile_from_totals_sql(column: str, q: float) -> str:
    """Return a SQL aggregate for quantile ``q`` over distinct values with ``before`` and ``total`` columns.

    The quantile is linearly interpolated at position ``q * (total - 1)`` of the sorted values.
    """
    position = f"{literal(q)} * (total - 1)"
    value = f"double({quoted(column)})"
    lower = f"max(IF(before <= floor({position}), {value}, NULL))"
    upper = f"max(IF(before <= ceil({position}), {value}, NULL))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def exact_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles of a column's non-null values without moving them to a single partition."""
    group_columns = list(by) or ["_everything"]
    non_null_df = derive(df.where(all_not_null([column])), _everything="0")
    totals_df = with_running_totals(
        aggregate(non_null_df, [*group_columns, column], n="count(*)"),
        [column],
        group_columns,
    )
    return aggregate(
        totals_df,
        by,
        **{name: quantile_from_totals_sql(column, q) for name, q in quantiles.items()},
    )
