"""Pearson and Spearman correlation tests and matrices."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.probability import correlation_p_value
from boxreel.functions.sql import all_finite, array_of, literal, quoted, stack_rows
from boxreel.operators.joins import KeySpread, join_skewed
from boxreel.operators.moments import Moments, correlation_sql
from boxreel.operators.ordering import with_running_totals
from boxreel.runtime import is_broadcastable, materialize

ColumnPairs = Sequence[tuple[str, str]]


def _explode_pairs(df: DataFrame, pairs: ColumnPairs, by: Sequence[str]) -> DataFrame:
    """Explode each row into one (pair, x, y) row per column pair, where ``pair`` is the index into ``pairs``."""
    xs, ys = (
        array_of(f"double({quoted(name)})" for name in names) for names in zip(*pairs)
    )
    exploded = project(df, *by, xs=xs, ys=ys).selectExpr(
        "*", "posexplode(xs) AS (pair, x)"
    )
    return project(exploded, *by, "pair", "x", y="ys[pair]")


def _with_pair_labels(results: DataFrame, pairs: ColumnPairs) -> DataFrame:
    col_x, col_y = (f"{array_of(map(literal, names))}[pair]" for names in zip(*pairs))
    return derive(results, col_x=col_x, col_y=col_y).drop("pair")


def compute_pair_moments(
    df: DataFrame, pairs: ColumnPairs, by: Sequence[str] = ()
) -> Moments:
    """Compute the moments of ``x`` and ``y`` per group and pair (col_x, col_y), using pairwise-complete rows."""
    points = _explode_pairs(df, pairs, by)
    if not by:
        all_pairs = project(
            df.sparkSession.range(len(pairs), numPartitions=1), pair="int(id)"
        )
        points = points.unionByName(all_pairs, allowMissingColumns=True)
    table = _with_pair_labels(
        Moments.of(points, ["x", "y"], [*by, "pair"]).table, pairs
    )
    return Moments(table, ("x", "y"), (*by, "col_x", "col_y"))


def pearson_test(moments: Moments, x: str = "x", y: str = "y") -> DataFrame:
    """Return ``n``, ``r`` and the two-sided p-value ``p`` per group. The p-value is 1 for two points."""
    p = f"IF(n = 2 AND r IS NOT NULL, 1D, {correlation_p_value('r', 'n - 2')})"
    return project(moments.table, *moments.by, "n", r=moments.r(x, y), p=p)


def partial_test(
    moments: Moments, x: str = "x", y: str = "y", covariate: str = "z"
) -> DataFrame:
    """Return ``n``, the partial correlation ``r`` and two two-sided p-values per group.

    ``p`` treats the residuals as raw observations, with n - 2 degrees of freedom. ``p_adjusted`` subtracts
    one more for ``covariate``, and equals the p-value of ``x`` in the regression on both predictors.
    """
    p_values = {
        "p": correlation_p_value("r", "n - 2"),
        "p_adjusted": correlation_p_value("r", "n - 3"),
    }
    return project(
        moments.table,
        *moments.by,
        "n",
        r=moments.partial_r(x, y, covariate),
        **p_values,
    )


def _compute_centred_ranks(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct value's average rank on axis 0 (x) or 1 (y), minus the mean rank."""
    values = points.selectExpr(
        *map(quoted, keys), "n", "posexplode(array(x, y)) AS (axis, value)"
    )
    totals = with_running_totals(
        aggregate(values, [*keys, "axis", "value"], n="sum(n)"),
        ["value"],
        [*keys, "axis"],
    )
    return materialize(
        project(totals, *keys, "axis", "value", rank="before + (n - total) / 2")
    )


def spearman(df: DataFrame, pairs: ColumnPairs, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``spearman_r`` for each group and pair (col_x, col_y) that has complete rows.

    Ranks are exact and computed over those rows, with ties given their average rank. Duplicate points
    are pre-aggregated and only distinct values are sorted, so heavily tied data is cheaper to rank.
    Group columns must not be null.
    """
    keys = [*by, "pair"]
    complete_df = _explode_pairs(df, pairs, by).where(all_finite(["x", "y"]))
    points = materialize(aggregate(complete_df, [*keys, "x", "y"], n="count(*)"))
    ranks = _compute_centred_ranks(points, keys)
    ranked = points
    for axis, name in enumerate(["x", "y"]):
        lookup = project(
            ranks.where(f"axis = {axis}"),
            *keys,
            **{name: "value", f"rank_{name}": "rank"},
        )
        spread = (
            KeySpread()
            if is_broadcastable(lookup)
            else KeySpread.measure(points, [*keys, name])
        )
        ranked = join_skewed(ranked, lookup, [*keys, name], spread=spread)
    rho = correlation_sql(
        "sum(n * rank_x * rank_y)",
        "sum(n * rank_x * rank_x)",
        "sum(n * rank_y * rank_y)",
    )
    return _with_pair_labels(aggregate(ranked, keys, spearman_r=rho), pairs)


def pearson_and_spearman(
    df: DataFrame, pairs: ColumnPairs, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``pearson_r`` and ``spearman_r`` per group and pair (col_x, col_y), using its complete rows."""
    moments = compute_pair_moments(df, pairs, by)
    joined = moments.table.join(
        spearman(df, [(x, y) for x, y in pairs if x != y], by), list(moments.by), "left"
    )
    # A column's correlation with itself is either 1 or undefined, so it needs no ranking.
    spearman_r = "IF(col_x = col_y, pearson_r, spearman_r)"
    return project(
        joined, *moments.by, "n", pearson_r=moments.r("x", "y"), spearman_r=spearman_r
    )


def correlation_matrix_long(moments: Moments) -> DataFrame:
    """Return the correlation matrix in long format: (col_x, col_y, n, r) for every ordered column pair."""
    row_exprs = [
        (literal(a), literal(b), "n", moments.r(a, b))
        for a, b in product(moments.columns, repeat=2)
    ]
    return moments.table.selectExpr(
        *map(quoted, moments.by), stack_rows(row_exprs, "col_x, col_y, n, r")
    )


def correlation_matrix_wide(moments: Moments) -> DataFrame:
    """Return the correlation matrix in wide format: one row and one column per variable."""
    row_exprs = [
        (literal(a), *(moments.r(a, b) for b in moments.columns))
        for a in moments.columns
    ]
    names = ", ".join(map(quoted, ["variable", *moments.columns]))
    return moments.table.selectExpr(
        *map(quoted, moments.by), stack_rows(row_exprs, names)
    )


def rank_variables(correlations: DataFrame, strength: str, name_col: str) -> DataFrame:
    """Add ``rank`` by descending ``strength``, nulls last, breaking ties by name. Expects one row per variable."""
    return derive(
        correlations,
        rank=f"row_number() OVER (ORDER BY {strength} DESC NULLS LAST, {quoted(name_col)})",
    )
