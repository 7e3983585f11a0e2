"""Test reports against hand-computed results on a small dataset."""

from datetime import date

import pytest

from boxreel.plans.quality import keys
from boxreel.plans.quality.reconciliation import reconcile_delivery
from boxreel.plans.studies import release, scores
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by hand"),
        movie=[(n, f"u{n}", f"T{n}", "2020-02-01") for n in range(1, 8)],
        performance=[
            (1, 10, 400, 90),
            (2, 20, 60, 30),
            (3, 30, 9, 9),
            (4, 0, 9, 9),
            (5, 40, 9, 9),
            (7, 200, 50, 25),
        ],
        distribution=[
            (1, 100, 4, 2),
            (2, 30, 3, 1),
            (3, 9, 1, 1),
            (4, 9, 0, 1),
            (5, 9, 1, None),
            (6, 9, 1, 1),
        ],
        user_reviews=[
            (11, 1, "ann", "2020-02-05", 2),
            (12, 1, "bo", "2020-02-05", 3),
            (13, 1, "cy", "2020-03-01", 10),
            (14, 2, "ann", "2020-03-01", 5),
            (15, 2, "bo", "2020-02-10", None),
        ],
        expert_reviews=[
            (21, 1, "Kim", "kim", "2020-01-25", 80),
            (22, 2, "Kim", "kim", "2020-02-04", 40),
        ],
        metaclean_raw=[
            {"url": "u", "title": " ", "reldate": "NULL"},
            {"title": "T", "reldate": ""},
        ],
        sales_raw=[
            *[
                {
                    "title": "T1",
                    "date_normalized": "01/02/2020",
                    "production_budget": "$11",
                    "theatre_count": "4.0",
                }
            ]
            * 2,
            {
                "title": "T5",
                "date_normalized": "2020-02-01",
                "production_budget": "1",
                "avg_run_per_theatre": "2.5",
            },
            {"title": "t1", "date_normalized": "1/2/2020"},
            {"title": "nowhere", "date_normalized": "31/2/2020"},
        ],
        userreviews_raw=[
            ("u1", "9", "ann", "5/2/2020"),
            ("u2", "x", "bo", "10/2/2020"),
            *[("u1", "1", "dee", "5/2/2020")] * 3,
            *[("U1", "1", "dee", "5/2/2020")] * 2,
            ("u1", "1", None, "never"),
            ("u1", "1", "", " "),
        ],
        expertreviews_raw=[
            ("u1", "K.", None, "80", "kim", "25/1/2020"),
            ("", "K.", None, "1", "kim", "1/2/2020"),
        ],
    )


def test_not_null_check_reports_violations(spark, folder):
    result = keys.check_not_null(spark, folder)
    assert result.count() == 11
    assert collect_sorted_rows(result.where("NOT passed").drop("passed")) == [
        ("expertreviews_raw", "url", 2, 0, 1, 0),
        ("metaclean_raw", "reldate", 2, 0, 1, 1),
        ("metaclean_raw", "title", 2, 0, 1, 0),
        ("metaclean_raw", "url", 2, 1, 0, 0),
        ("sales_raw", "date_normalized", 5, 0, 0, 1),
        ("userreviews_raw", "datep", 9, 0, 1, 1),
        ("userreviews_raw", "reviewer", 9, 1, 1, 0),
    ]


def test_foreign_key_check_reports_missing_films(spark, folder):
    assert collect_sorted_rows(keys.check_foreign_keys(spark, folder)) == [
        ("expertreviews_raw", "", None, 1),
        ("sales_raw", "t1", date(2020, 2, 1), 1),
        ("userreviews_raw", "U1", None, 2),
    ]


def test_counts_review_load_outcomes(spark, folder):
    outcomes = [
        "already_stored",
        "bad_date",
        "inserted",
        "missing_key",
        "repeated",
        "unknown_film",
    ]
    counts = {"critic": [1, 0, 0, 0, 0, 1], "user": [2, 1, 1, 1, 2, 2]}
    expected = [
        (feed, *outcome) for feed in counts for outcome in zip(outcomes, counts[feed])
    ]
    assert (
        collect_sorted_rows(keys.count_review_load_outcomes(spark, folder)) == expected
    )


def test_film_scorecard(spark, folder):
    unreviewed = (0, 0, None, None, None)
    assert collect_sorted_rows(
        scores.film_scorecard(spark, folder).where("movie_id NOT IN (3, 5)")
    ) == [
        (1, 100, 25, 100, 4, 1, 3, 80, 5, 3),
        (2, 30, 10, 20, 2, 1, 1, 40, 5, 5),
        (4, 9, None, None, 1, *unreviewed),
        (6, 9, 9, None, None, *unreviewed),
        (7, 25, None, None, 2, *unreviewed),
    ]


def test_score_curve_by_day(spark, folder, as_if_large):
    assert collect_sorted_rows(scores.score_curve_by_day(spark, folder)) == [
        ("critic", -7, 1, 1, 80, 80, 0.5),
        ("critic", 3, 1, 1, 40, 60, 1),
        ("user", 4, 2, 1, 2.5, 2.5, 0.5),
        ("user", 29, 2, 2, 7.5, 5, 1),
    ]


def test_release_study_attrition(spark, folder):
    budgets = [50, 20, 20, 15, 20, 15, 10]
    expected = [
        (stage, 8 - stage, int(stage > 1), budget)
        for stage, budget in enumerate(budgets, start=1)
    ]
    assert (
        collect_sorted_rows(release.release_study_attrition(spark, folder)) == expected
    )


def test_reconciliation_reports_mismatched_values(spark, folder):
    assert collect_sorted_rows(reconcile_delivery(spark, folder)) == [
        ("distribution", 5, 5, "avg_run_per_theatre", None, 2.5, 1),
        ("performance", 1, 1, "production_budget", 10, 11, 2),
        ("user_reviews", 11, 1, "idvscore", 2, 9, 1),
    ]
