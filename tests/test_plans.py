"""Physical plan and scalability tests for jobs on large tables."""

import re

import pytest

from boxreel.operators.ordering import exact_quantiles
from boxreel.plans.ingest.exports import sorted_sales_export
from boxreel.plans.quality.matching import sales_near_matches
from boxreel.plans.reviews.raters import critic_agreement
from boxreel.plans.studies import budget, critic, release, robustness, scores
from tests.support import collect_sorted_rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_release_study_avoids_python_udfs_pushes_down_filters_and_prunes_columns(
    spark, awkward, plan_of
):
    plan = plan_of(release.release_study_partials(spark, awkward))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (
        "GreaterThan(production_budget,0.00)" in plan and "IsNotNull(idvscore)" in plan
    )
    assert not re.search("ReadSchema: .*(reviewer|title|url)", plan)


@pytest.mark.parametrize(
    "job",
    [
        sorted_sales_export,
        sales_near_matches,
        critic_agreement,
        scores.film_scorecard,
        budget.budget_study_matrices,
        critic.budget_residuals,
        release.describe_numeric,
        release.release_study_diagnostics,
        robustness.influential_films,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_broadcast_cartesian_product_or_single_partition(
    spark, awkward, plan_of, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(job(spark, awkward))
    )


def test_sample_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(critic.scatter_sample(spark, awkward))
    )


def test_exact_quantiles_avoid_buffering_percentile_aggregate(spark, plan_of):
    assert "percentile" not in plan_of(
        exact_quantiles(spark.range(100), "id", {"median": 0.5})
    )


def test_critic_agreement_avoids_join_explosion_on_skewed_film(spark, tmp_path):
    """A self-join of all 40,000 critics of film 0 would produce 800 million pairs."""
    films_by_critic = {
        critic_id: [0, *range(critic_id // 2 * 4 + 1, critic_id // 2 * 4 + 5)]
        for critic_id in range(40_000)
    }
    reviews = [
        (movie_id, None, f"{critic_id:05}", "2020-01-01", movie_id % 7)
        for critic_id in films_by_critic
        for movie_id in films_by_critic[critic_id]
    ]
    folder = write_tables(
        tmp_path, expert_reviews=[(i, *review) for i, review in enumerate(reviews)]
    )
    expected = [
        (f"{critic_id:05}", f"{critic_id + 1:05}", 5)
        for critic_id in range(0, 40_000, 2)
    ]
    assert (
        collect_sorted_rows(
            critic_agreement(spark, folder), "critic_a", "critic_b", "films"
        )
        == expected
    )
