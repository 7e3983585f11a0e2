"""Split a sorted table into equal-sized blocks, for tasks that compare each row with its neighbours."""

from pyspark.sql import DataFrame, GroupedData

from boxreel.functions.frames import derive


def group_with_neighbours(sorted_df: DataFrame, block_rows: int) -> GroupedData:
    """Group rows into blocks by zero-based ``position``, with one row of overlap on each side of the ``is_own`` rows."""
    max_position = max(sorted_df.count() - 1, 0)
    block_exprs = ", ".join(
        f"greatest(least(position + {offset}, {max_position}), 0) DIV {block_rows}"
        for offset in (-1, 0, 1)
    )
    exploded_df = derive(
        sorted_df, block=f"explode(array_distinct(array({block_exprs})))"
    )
    return derive(exploded_df, is_own=f"block = position DIV {block_rows}").groupBy(
        "block"
    )
