"""Test that job results are unaffected by repeated shuffle file loss, which simulates lost executors."""

import pytest

from boxreel.plans.quality.matching import group_duplicate_films
from boxreel.plans.studies.budget import budget_study_matrices
from boxreel.plans.studies.critic import MODELS, critic_study
from boxreel.plans.warehouse.load import load_warehouse
from boxreel.plans.warehouse.maintenance import cascade_key_update
from boxreel.sources.store import Store


def test_moments_computed_during_write_count_each_row_once(
    spark, sample, tmp_path, as_if_large, losing_shuffle_files
):
    results = critic_study(spark, sample, str(tmp_path)).collect()
    films_pdf = Store(spark, str(tmp_path)).read("critic_dataset").toPandas()
    for result in results:
        assert result.n == len(films_pdf)
        assert result.r == pytest.approx(
            films_pdf[MODELS[result.outcome]]
            .astype(float)
            .corr(films_pdf[result.outcome])
        )
