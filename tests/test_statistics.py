"""Tests for statistical operators on small tables with known results and on degenerate inputs."""

from itertools import combinations, combinations_with_replacement
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from boxreel.operators.approx_ranks import approx_spearman
from boxreel.operators.clustering import compute_cluster_profiles
from boxreel.operators.correlation import pearson_and_spearman, pearson_test
from boxreel.operators.diagnostics import compute_diagnostics
from boxreel.operators.effects import fit_two_way_effects
from boxreel.operators.moments import Moments
from boxreel.operators.regression import Fit, compute_trend_points
from boxreel.operators.wide import pairwise_moments, wide_least_squares
from boxreel.runtime import create_small_table
from tests.brute_force import Ols
from tests.support import assert_result, configured, collect_sorted_rows

X = [1, 2, 3, 4, 5, 6, 7, 8]
Y = [2, 1, 4, 4, 7, 5, 9, 12]
Z = [3, 1, 4, 1, 5, 9, 2, 6]
W = [2, None, 1, None, 9, 4, 4, 7]


def make_numeric_df(spark, **columns):
    return create_small_table(
        spark, zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    ).repartition(3)


def groups(spark, **points_by_group):
    rows = [
        (name, *point) for name, points in points_by_group.items() for point in points
    ]
    return create_small_table(
        spark, rows, "name string, x double, z double, y double"
    ).repartition(5)


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def test_pearson_test(spark):
    assert collect_sorted_rows(
        pearson_test(Moments.of(make_numeric_df(spark, x=X, y=Y), ["x", "y"]))
    )[0] == approx((8, 0.923080, 0.001073))


def test_pearson_test_on_degenerate_groups(spark):
    df = groups(
        spark,
        constant=[(0.1, 0, y) for y in range(50)],
        missing=[(None, 0, 1), (nan, 0, 2), (inf, 0, 3)],
        one=[(1, 0, 1)],
        perfect=[(x / 7, 0, 1e9 - 3 * x) for x in range(3)],
        two=[(1, 0, 1), (2, 0, 5)],
    )
    assert collect_sorted_rows(pearson_test(Moments.of(df, ["x", "y"], ["name"]))) == [
        ("constant", 50, None, None),
        ("missing", 0, None, None),
        ("one", 1, None, None),
        ("perfect", 3, -1, 0),
        ("two", 2, 1, 1),
    ]


def test_spearman_ranks_after_dropping_incomplete_rows(spark, as_if_large):
    xw_row, xy_row = collect_sorted_rows(
        pearson_and_spearman(
            make_numeric_df(spark, x=X, y=Y, w=W), [("x", "y"), ("x", "w")]
        )
    )
    assert xw_row == approx(("x", "w", 6, 0.584767, 0.579771))
    assert xy_row == approx(("x", "y", 8, 0.923080, 0.946125))


def test_model_summary(spark, as_if_large):
    df = make_numeric_df(spark, id=X, x=X, y=Y, z=Z)
    moments = Moments.of(df, ["x", "z", "y"])
    fit = Fit.of(moments, "y", ["x", "z"])
    stats_df = moments.table.selectExpr(
        moments.partial_r("x", "y", "z"),
        moments.slope("y", "x"),
        moments.intercept("y", "x"),
    )
    assert collect_sorted_rows(stats_df)[0] == approx((0.913280, 1.380952, -0.714286))
    assert collect_sorted_rows(
        fit.coefficients(), "term", "estimate", "std_error", "p"
    ) == [
        approx(("intercept", -0.550306, 1.329271, 0.696041)),
        approx(("x", 1.440945, 0.287414, 0.004058)),
        approx(("z", -0.111986, 0.256157, 0.680220)),
    ]
    assert collect_sorted_rows(fit.statistics())[0] == approx(
        (
            8,
            5,
            0.857523,
            0.800532,
            15.046708,
            0.007662,
            -13.412619,
            32.825238,
            33.063562,
        )
    )
    diagnostics = collect_sorted_rows(
        compute_diagnostics(fit, df, "id"),
        "durbin_watson",
        "skew",
        "kurtosis",
        "jarque_bera",
        "condition_number",
    )
    assert diagnostics[0] == approx(
        (2.539834, -0.192787, 1.613426, 0.690418, 15.520935)
    )


def test_omnibus_follows_its_null_distribution(spark):
    draws = np.random.default_rng(3).normal(size=(2, 3000 * 40))
    df = make_numeric_df(
        spark, id=np.arange(draws.shape[1]), x=draws[0], y=draws[1]
    ).selectExpr("*", "id % 3000 AS sample")
    diagnostics = compute_diagnostics(
        Fit.of(Moments.of(df, ["x", "y"], ["sample"]), "y", ["x"]), df, "id"
    ).toPandas()
    assert diagnostics.omnibus.mean() == pytest.approx(2, abs=0.12)
    assert (diagnostics.omnibus_p < 0.1).mean() == pytest.approx(0.1, abs=0.02)


def test_degenerate_models(spark):
    df = groups(
        spark,
        collinear=[(x / 3, 7 - x / 9, y) for x, y in zip(X, Y)],
        constant=[(x, 0.1, y) for x, y in zip(X, Y)],
        perfect=[(x, z, 2 * x - z / 3) for x, z in zip(X, Z)],
        three=[(1, 0, 3), (2, 0, 5), (1, 1, 9)],
        two=[(1, 2, 3), (2, 1, 5)],
    )
    moments = Moments.of(df, ["x", "z", "y"], ["name"])
    fit = Fit.of(moments, "y", ["x", "z"])
    estimates_df = fit.table.selectExpr(
        "name",
        fit.coefficient("x"),
        fit.std_error("x"),
        moments.partial_r("x", "y", "z"),
    )
    assert collect_sorted_rows(estimates_df) == [
        ("collinear", None, None, None),
        ("constant", None, None, None),
        approx(("perfect", 2, 0, 1)),
        approx(("three", 2, None, 1)),
        ("two", None, None, None),
    ]
    assert {row[2:] for row in collect_sorted_rows(fit.statistics())} == {(None,) * 8}
    diagnostics_df = compute_diagnostics(
        fit, df.selectExpr("*", "x + 10 * z AS id"), "id"
    )
    assert {row[2:] for row in collect_sorted_rows(diagnostics_df)} == {(None,) * 8}


def test_fit_supports_any_number_of_predictors(spark):
    data = dict(
        zip(
            ["y", "a b", "c.d", "e", "f"],
            np.random.default_rng(1).normal(1e6, 1, (5, 40)),
        )
    )
    fit = Fit.of(
        Moments.of(make_numeric_df(spark, **data), list(data)), "y", list(data)[1:]
    )
    expected = Ols.of(*(values - 1e6 for values in data.values()))
    slopes = collect_sorted_rows(fit.coefficients(), "term", "estimate", "std_error")[
        :-1
    ]
    assert slopes == [
        approx(term)
        for term in zip(list(data)[1:], expected.beta[1:], expected.errors[1:])
    ]


def test_pooled_moments_match_ungrouped_moments(spark):
    df = groups(
        spark,
        a=[(1e12 + x, 0.1, y) for x, y in zip(X, Y)],
        b=[(1e12 - 3, 0.1, 8)],
        none=[(None, 0.1, 1)],
    )
    pooled = Moments.of(df, ["x", "z", "y"], ["name"]).pooled([])
    actual = collect_sorted_rows(
        pooled.table.selectExpr("n", pooled.r("x", "y"), pooled.r("z", "y"))
    )[0]
    assert actual == (
        9,
        pytest.approx(np.corrcoef([*X, -3], [*Y, 8])[0, 1], rel=1e-4),
        None,
    )


def test_trend_requires_two_distinct_x_values(spark):
    df = groups(spark, line=[(0, 0, 1), (4, 0, 9)], upright=[(1, 0, 1), (1, 0, 2)])
    assert collect_sorted_rows(compute_trend_points(df, ["name"], count=3)) == [
        ("line", 0, 0, 1),
        ("line", 1, 2, 5),
        ("line", 2, 4, 9),
    ]


def test_pairwise_moments_handle_outliers_and_locally_constant_columns(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(5).normal(size=(300, 5)), columns=list("abcde")
    )
    pdf.loc[:199, "b"] = nan
    pdf.loc[:199, "c"] += 1e15
    pdf.loc[200:, "d"] = 0.1
    pdf["e"] = inf
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        moments = pairwise_moments(make_numeric_df(spark, **pdf), list(pdf))
        actual_df = moments.table.selectExpr(
            "col_x", "col_y", "n", f"{moments.r('x', 'y')} AS r"
        )
        expected = []
        for x, y in combinations_with_replacement(pdf, 2):
            finite_pdf = pdf[np.isfinite(pdf[x] + pdf[y])]
            has_variance = finite_pdf[x].nunique() > 1 and finite_pdf[y].nunique() > 1
            expected.append(
                {
                    "col_x": x,
                    "col_y": y,
                    "n": len(finite_pdf),
                    "r": finite_pdf[x].corr(finite_pdf[y]) if has_variance else None,
                }
            )
        assert_result(actual_df, expected)


def test_wide_least_squares_excludes_constants_and_returns_nulls_when_collinear(spark):
    df = make_numeric_df(spark, y=[*Y, 1], x=[*X, nan], flat=[0.1] * 9, z=[*Z, 1])
    assert collect_sorted_rows(
        wide_least_squares(df, "y", ["x", "flat", "z"]),
        "term",
        "n",
        "estimate",
        "std_error",
    ) == [
        ("flat", 8, None, None),
        approx(("intercept", 8, -0.550306, 1.329271)),
        approx(("x", 8, 1.440945, 0.287414)),
        approx(("z", 8, -0.111986, 0.256157)),
    ]
    collinear_df = wide_least_squares(
        df.selectExpr("*", "x / 3 - z AS mix"), "y", ["x", "z", "mix"]
    )
    assert set(
        collect_sorted_rows(collinear_df, "n", "estimate", "std_error", "t")
    ) == {(8, None, None, None)}


def test_approximate_spearman_meets_error_bound_when_missing_not_at_random(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=4000)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": np.exp(3 * base + rng.normal(size=4000)),
            "ties": np.round(base).clip(0),
        }
    )
    pdf["tails"] = np.where(
        (base < -2.8) | (base > 1), rng.normal(size=4000) - base, nan
    )
    pdf["sliver"] = np.where(np.abs(base) < 0.003, -base, nan)
    matrix = pdf.corr(method="spearman")
    expected = [
        {
            "col_x": x,
            "col_y": y,
            "n": int((pdf[x] + pdf[y]).count()),
            "rho": matrix.loc[x, y],
        }
        for x, y in combinations(pdf, 2)
    ]
    assert_result(
        approx_spearman(make_numeric_df(spark, **pdf), list(pdf), max_error=0.02),
        expected,
        tolerance=0.02,
    )


def test_two_way_effects_match_closed_form_ridge_solution(spark, as_if_large):
    rng = np.random.default_rng(2)
    items = rng.integers(0, 8, 60).clip(2) - 2
    raters = rng.integers(0, 4, 60)
    scores = rng.integers(0, 100, 60)
    design = np.hstack([np.eye(6)[items], np.eye(4)[raters]])
    expected = np.linalg.solve(
        design.T @ design + np.eye(10), design.T @ (scores - scores.mean())
    )
    effects = fit_two_way_effects(
        make_numeric_df(spark, film=items, critic=raters, score=scores),
        "film",
        "critic",
        "score",
    )
    actual = collect_sorted_rows(effects.items, "film", "effect") + collect_sorted_rows(
        effects.raters, "critic", "effect"
    )
    assert [effect for _, effect in actual] == approx(expected)


def test_clusters_are_never_empty(spark):
    df = make_numeric_df(spark, a=[0] * 200 + [1, 2, 50, nan], flat=[3] * 204)
    assert collect_sorted_rows(
        compute_cluster_profiles(df, ["a", "flat"], k=4).where("feature = 'a'"),
        "size",
        "centre",
    ) == [
        (1, 1),
        (1, 2),
        (1, 50),
        (200, 0),
    ]
    assert compute_cluster_profiles(df, ["a", "flat"], k=5).isEmpty()
