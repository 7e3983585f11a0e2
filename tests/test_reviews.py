"""Check review analyses and approximate raw-data profiles against pandas and NumPy."""

from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from boxreel.functions.duckdb_sql import parse_day_first_date
from boxreel.plans.quality import matching, profiles
from boxreel.plans.reviews import features, raters
from boxreel.sources.store import Store
from tests.brute_force import Ols, edit_distance, normalize_title
from tests.support import assert_result, run_duckdb, read_pandas, collect_sorted_rows


def read_numeric_columns(folder: str) -> pd.DataFrame:
    """Read the score and feature columns, replacing missing or infinite values with NaN."""
    numeric_pdf = (
        read_pandas(folder, "expert_reviews_full").select_dtypes("number").astype(float)
    )
    return numeric_pdf.where(np.isfinite(numeric_pdf))


def expected_matrix_cells(
    pdf: pd.DataFrame, make_pairs, method: str, output_col: str
) -> list[dict]:
    non_null = pdf.notna().astype(int)
    counts = non_null.T @ non_null
    matrix = pdf.corr(method, min_periods=2)
    return [
        {"col_x": x, "col_y": y, "n": counts.at[x, y], output_col: matrix.at[x, y]}
        for x, y in make_pairs(pdf, 2)
    ]


def test_pearson_matrix(spark, tables):
    expected = expected_matrix_cells(
        read_numeric_columns(tables), combinations_with_replacement, "pearson", "r"
    )
    assert_result(features.feature_correlation_matrix(spark, tables), expected)


def test_approximate_spearman_matrix(spark, tables):
    expected = expected_matrix_cells(
        read_numeric_columns(tables), combinations, "spearman", "rho"
    )
    assert_result(
        features.approx_spearman_matrix(spark, tables), expected, tolerance=0.02
    )


def test_regression_on_all_features(spark, tables):
    pdf = read_numeric_columns(tables).dropna()
    non_constant_cols = [name for name in pdf.columns[1:] if pdf[name].nunique() > 1]
    fit = Ols.of(pdf.idvscore, *(pdf[name] for name in non_constant_cols))
    stats_by_term = (
        dict(
            zip(
                ["intercept", *non_constant_cols],
                zip(fit.beta, fit.errors, fit.beta / fit.errors),
            )
        )
        if len(pdf)
        else {}
    )
    expected = [
        {
            "term": term,
            "n": len(pdf),
            **dict(
                zip(["estimate", "std_error", "t"], stats_by_term.get(term, [None] * 3))
            ),
        }
        for term in ["intercept", *pdf.columns[1:]]
    ]
    assert_result(
        features.feature_score_regression(spark, tables),
        expected,
        rel=1e-6,
        tolerance=1e-7,
    )


def test_approximate_quartiles(spark, tables):
    pdf = read_numeric_columns(tables)
    summary = features.approx_describe_features(spark, tables).collect()
    assert sorted(row.column_name for row in summary) == sorted(pdf)
    for row in summary:
        values = pdf[row.column_name].dropna()
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for q, value in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            assert (values < value).sum() <= (q + 0.005) * row.n + 1
            assert (values <= value).sum() >= (q - 0.005) * row.n - 1


def test_review_style_clustering_converges(spark, sample):
    pdf = read_numeric_columns(sample).drop(columns="idvscore").dropna()
    clusters = features.cluster_review_styles(spark, sample).toPandas()
    centroids = clusters.pivot(index="cluster", columns="feature", values="centre")[
        pdf.columns
    ]
    sizes = clusters.groupby("cluster")["size"].first()
    assert (
        sizes.index.tolist() == list(range(1, 9))
        and sizes.is_monotonic_decreasing
        and sizes.sum() == len(pdf)
    )
    assert (sizes @ centroids / len(pdf)).tolist() == pytest.approx(pdf.mean().tolist())

    non_constant_cols = pdf.columns[pdf.nunique() > 1]
    scaled_points, scaled_centroids = (
        ((values - pdf.mean()) / pdf.std())[non_constant_cols].to_numpy()
        for values in (pdf, centroids)
    )
    assigned_sse = np.square(scaled_points).sum() - sizes @ np.square(
        scaled_centroids
    ).sum(axis=1)
    nearest_sse = (
        np.square(scaled_points[:, None] - scaled_centroids)
        .sum(axis=2)
        .min(axis=1)
        .sum()
    )
    assert 0.99 * assigned_sse <= nearest_sse <= assigned_sse * (1 + 1e-9)


def test_predicted_critic_scores_beat_mean_baseline(spark, sample):
    reviews = read_pandas(sample, "expert_reviews_full")
    predictions = features.predict_missing_review_scores(spark, sample).toPandas()
    held_out = predictions[predictions.split == "held_out"]
    valid_scores = reviews.idvscore[reviews.idvscore.between(0, 100)]
    training_mean = (valid_scores.sum() - held_out.actual.sum()) / (
        len(valid_scores) - len(held_out)
    )
    assert (predictions.split == "missing").sum() == len(reviews) - len(
        valid_scores
    ) and predictions.predicted.between(0, 100).all()
    assert np.linalg.norm(held_out.predicted - held_out.actual) < 0.9 * np.linalg.norm(
        training_mean - held_out.actual
    )


def test_critic_score_prediction_handles_edge_cases_and_empty_input(
    spark, awkward, empty
):
    predictions = features.predict_missing_review_scores(spark, awkward).toPandas()
    assert (
        predictions.split.value_counts().to_dict() == {"held_out": 9, "missing": 7}
        and predictions.predicted.between(0, 100).all()
    )
    assert features.predict_missing_review_scores(spark, empty).isEmpty()


def test_adjusted_scores_match_closed_form_ridge_solution(spark, tables, tmp_path):
    films = (
        raters.critic_adjusted_scores(spark, tables, str(tmp_path))
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    critics = (
        Store(spark, tmp_path)
        .read("critic_effects")
        .toPandas()
        .set_index("reviewer_normalized")
        .sort_index()
    )
    reviews = read_pandas(tables, "expert_reviews").dropna(subset="idvscore")
    design = np.hstack(
        [
            pd.get_dummies(reviews[name], dtype=float)
            for name in ("movie_id", "reviewer_normalized")
        ]
    )
    mean = reviews.idvscore.mean()
    expected = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (reviews.idvscore - mean),
    )
    assert [*(films.adjusted_score - mean), *critics.effect] == pytest.approx(
        expected.tolist(), abs=1e-6
    )
    assert films.raw_mean.tolist() == pytest.approx(
        reviews.groupby("movie_id").idvscore.mean().tolist()
    )


def test_predicted_user_scores_beat_film_mean_baseline(spark, sample):
    reviews = (
        read_pandas(sample, "user_reviews")
        .dropna(subset="idvscore")
        .set_index("review_id")
        .sort_index()
    )
    is_held_out = np.array([review_date.day >= 25 for review_date in reviews.datep])
    training = reviews[~is_held_out]
    held_out = reviews[is_held_out]
    film_mean = held_out.movie_id.map(
        training.groupby("movie_id").idvscore.mean()
    ).fillna(training.idvscore.mean())
    predictions = (
        raters.predict_user_scores(spark, sample)
        .toPandas()
        .set_index("review_id")
        .sort_index()
    )
    assert predictions.idvscore.to_dict() == held_out.idvscore.to_dict()
    assert predictions.predicted.between(
        training.idvscore.min(), training.idvscore.max()
    ).all()
    assert np.linalg.norm(
        predictions.predicted - predictions.idvscore
    ) < 0.98 * np.linalg.norm(film_mean - held_out.idvscore)


def test_near_matches_equal_brute_force_cross_join(spark, tables):
    films = [
        (*film, normalize_title(film[1]))
        for film in read_pandas(tables, "movie")[
            ["movie_id", "title", "reldate"]
        ].values
    ]
    reports = run_duckdb(
        tables,
        f"SELECT title, {parse_day_first_date('date_normalized')} AS day FROM sales_raw",
    ).drop_null()
    unmatched = set(zip(*reports.to_pydict().values())) - {film[1:3] for film in films}
    expected = [
        (title, report_date, movie_id, distance, (report_date - release_date).days)
        for title, report_date in unmatched
        for movie_id, _, release_date, normalized_film_title in films
        if abs((report_date - release_date).days) <= 14
        and normalized_film_title
        and normalize_title(title)
        if (distance := edit_distance(normalize_title(title), normalized_film_title))
        <= 1
    ]
    assert collect_sorted_rows(matching.sales_near_matches(spark, tables)) == sorted(
        expected
    )


def test_distinct_users_per_url(spark, tables):
    users_by_url = (
        read_pandas(tables, "userreviews_raw")
        .dropna(subset=["url", "reviewer"])
        .groupby("url")
        .reviewer
    )
    actual = (
        profiles.approx_distinct_reviewers(spark, tables).toPandas().set_index("url")
    )
    assert actual.row_count.to_dict() == users_by_url.size().to_dict()
    assert actual.reviewers.to_dict() == pytest.approx(
        users_by_url.nunique().to_dict(), rel=0.05
    )


def test_frequent_urls_and_users(spark, tables):
    actual = (
        profiles.approx_frequent_values(spark, tables).toPandas().sort_values("rank")
    )
    for column in ("url", "reviewer"):
        counts = read_pandas(tables, "userreviews_raw")[column].value_counts()
        top_values = actual[actual.column_name == column]
        tolerance = 0.0005 * counts.sum()
        assert top_values["rank"].tolist() == list(range(1, min(len(counts), 20) + 1))
        assert (top_values.total == counts.sum()).all()
        assert top_values.approx_count.tolist() == pytest.approx(
            counts[top_values.value].tolist(), abs=tolerance
        )
        assert (
            counts.drop(top_values.value)
            <= counts[top_values.value].min() + 2 * tolerance
        ).all()
