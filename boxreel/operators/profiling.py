"""Column profiling and exact or approximate summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import array_of, finite_or_null, is_finite, literal, quoted
from boxreel.functions.text import is_null_token
from boxreel.operators.ordering import exact_quantiles
from boxreel.operators.sketches import estimate_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _unpivot_columns(rows: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot to (i, value), where i is the column index. An extra null keeps each column present on empty input."""
    values = array_of(f"CAST({quoted(column)} AS {dtype})" for column in columns)
    placeholders_df = project(
        rows.sparkSession.range(len(columns), numPartitions=1),
        i="int(id)",
        value="NULL",
    )
    return rows.selectExpr(f"posexplode({values}) AS (i, value)").union(placeholders_df)


def _unpivot_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return derive(
        _unpivot_columns(rows, columns, "double"), value=finite_or_null("value")
    )


def _with_column_names(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the column index ``i`` with ``column_name``."""
    return summary_df.selectExpr(
        f"{array_of(map(literal, columns))}[i] AS column_name", "*"
    ).drop("i")


def _count_invalid_values(column: str, dtype: str) -> Column:
    """Return an aggregate that counts null tokens in a string column or non-finite values in a floating-point one."""
    if dtype == "string":
        return F.count_if(is_null_token(quoted(column)))
    return F.expr(
        f"count_if(NOT {is_finite(quoted(column))})"
        if dtype in ("float", "double")
        else "0L"
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null, null and non-finite counts, computed in one pass.

    ``token_count`` counts the non-null strings that represent a missing value.
    """
    totals_df = rows.agg(
        F.expr("count(*) AS total"),
        F.expr(array_of(f"count({quoted(name)})" for name in rows.columns)).alias(
            "counts"
        ),
        F.array(
            *(_count_invalid_values(name, dtype) for name, dtype in rows.dtypes)
        ).alias("suspect"),
    )
    profile_df = project(
        totals_df.selectExpr("*", "posexplode(counts) AS (i, present)"),
        "i",
        data_type=f"{array_of(literal(dtype) for _, dtype in rows.dtypes)}[i]",
        row_count="total",
        non_null="present - IF(data_type = 'string', 0, suspect[i])",
        null_count="total - present",
        non_finite="present - non_null",
        token_count="suspect[i] - non_finite",
    )
    return _with_column_names(profile_df, rows.columns)


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    unpivoted_df = _unpivot_numeric_columns(rows, columns)
    stats_df = aggregate(
        unpivoted_df,
        ["i"],
        n="count(value)",
        mean="avg(value)",
        stddev="stddev_samp(value)",
        minimum="min(value)",
        maximum="max(value)",
    )
    summary_df = stats_df.join(
        exact_quantiles(unpivoted_df, "value", QUARTILES, ["i"]), "i", "left"
    )
    return _with_column_names(
        summary_df.select("i", "n", "mean", "stddev", "minimum", *QUARTILES, "maximum"),
        columns,
    )


def approx_numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of each column's finite values."""
    probabilities = {"minimum": 0, **QUARTILES, "maximum": 1}
    estimates_df = estimate_quantiles(
        _unpivot_numeric_columns(rows, columns),
        "value",
        list(probabilities.values()),
        ["i"],
    )
    quantile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(probabilities)
    }
    return _with_column_names(
        project(estimates_df, "i", "n", **quantile_exprs), columns
    )


def approx_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float]]:
    """Return approximate quantiles of each column's finite values, or an empty list for a column with none."""
    estimates_df = estimate_quantiles(
        _unpivot_numeric_columns(rows, columns), "value", probabilities, ["i"]
    )
    return [row.quantiles or [] for row in sorted(estimates_df.collect())]


def text_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count and most frequent value. Ties go to the value that sorts first."""
    counts_df = aggregate(
        _unpivot_columns(rows, columns, "string"), ["i", "value"], n="count(value)"
    )
    summary_df = aggregate(
        counts_df,
        ["i"],
        n="sum(n)",
        n_distinct="count(value)",
        top="min(struct(-n AS rarity, value))",
    )
    mode_exprs = {"top_value": "top.value", "top_count": "nullif(-top.rarity, 0)"}
    return _with_column_names(
        project(summary_df, "i", "n", "n_distinct", **mode_exprs), columns
    )
