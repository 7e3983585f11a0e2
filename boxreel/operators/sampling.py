"""Sampling and bootstrap resampling. Draws hash the row ID, so they are independent of row order and task retries."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import literal, quoted
from boxreel.operators.joins import join_group_summary
from boxreel.operators.moments import Moments
from boxreel.operators.ordering import with_row_numbers
from boxreel.runtime import get_shuffle_partitions

# The probability of a higher Poisson(1) count is below double-precision machine epsilon.
_MAX_POISSON_COUNT = 17


def stratified_sample(
    df: DataFrame, stratum_column: str, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``draw``, ``stratum_rows`` and ``weight``.

    Spark keeps only ``sample_size`` rows per stratum in each task before the shuffle.
    """
    sampling_window = Window.partitionBy(stratum_column).orderBy(
        F.xxhash64(id_column, F.lit(seed)), id_column
    )
    sampled_df = df.withColumn("draw", F.row_number().over(sampling_window)).where(
        F.col("draw") <= sample_size
    )
    stratum_sizes_df = aggregate(df, [stratum_column], stratum_rows="count(*)")
    return derive(
        sampled_df.join(stratum_sizes_df, stratum_column),
        weight=f"stratum_rows / least(stratum_rows, {int(sample_size)})",
    )


def _poisson_count_sql(uniform_expr: str) -> str:
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_expr} < {literal(threshold)} THEN {count}D"
        for count, threshold in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {_MAX_POISSON_COUNT}D END"


def bootstrap_moments(
    df: DataFrame, moments: Moments, id_column: str, num_replicates: int, seed: int
) -> Moments:
    """Recompute ``moments`` for each bootstrap resample, keyed by ``replicate``. Rows in ``df`` must be complete.

    Each row gets a Poisson(1) weight in each resample (Hanley and MacGibbon, 2006), which samples
    with replacement without any coordination between tasks. The resampled means are
    relative to the original means.
    """
    spark = df.sparkSession
    # Replace the group keys with a numeric ID to keep the innermost aggregation cheap.
    groups_df = with_row_numbers(moments.table, "_group")
    deviations = {
        column: f"{quoted(column)} - {moments.mean(column)}"
        for column in moments.columns
    }
    centred_df = project(
        join_group_summary(df, groups_df, moments.by), "_group", id_column, **deviations
    )

    # Resampling multiplies the row count, so it needs more partitions than the input size suggests.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    replicated_df = derive(
        centred_df.repartition(num_partitions, id_column),
        replicate=f"explode(sequence(1, {int(num_replicates)}))",
    )
    weighted_df = derive(
        replicated_df,
        _uniform=f"shiftrightunsigned(xxhash64({quoted(id_column)}, replicate, {int(seed)}L), 11) / {literal(2**53)}",
        _times=_poisson_count_sql("_uniform"),
    )
    resampled_df = Moments.weighted(
        weighted_df, moments.columns, "_times", ["_group", "replicate"]
    ).table
    labelled_df = resampled_df.join(
        project(groups_df, "_group", *moments.by), "_group"
    ).drop("_group")
    return Moments(labelled_df, moments.columns, (*moments.by, "replicate"))
