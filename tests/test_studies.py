"""Validate study results against NumPy references computed on DuckDB-built datasets."""

import math
import shutil
from itertools import product

import numpy as np
import pandas as pd
import pytest

from boxreel.plans import end_to_end
from boxreel.plans.studies import (
    budget,
    critic,
    duckdb_sql,
    forecasts,
    release,
    robustness,
)
from boxreel.plans.studies.release_data import MODELS
from boxreel.plans.warehouse.duckdb_sql import child_loads_sql, film_load_sql
from boxreel.schemas import FEEDS, WAREHOUSE_NAMES, WAREHOUSE_TABLES
from boxreel.sources.store import Store
from tests.brute_force import (
    Ols,
    correlation_p,
    flush_to_zero,
    omnibus,
    partial_r,
    pearson,
    reference_staged_records,
    t_critical,
)
from tests.support import (
    assert_result,
    run_duckdb,
    read_pandas,
    collect_sorted_rows,
    write_tables,
)

BUDGET_COLUMN = "log_production_budget"


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def dataset(folder: str, sql: str = duckdb_sql.RELEASE_DATASET) -> pd.DataFrame:
    films = run_duckdb(folder, sql).to_pandas().sort_values("movie_id")
    return films.assign(year=[release_date.year for release_date in films.reldate])


def with_run_length(formula: str) -> str:
    unfiltered_sql = duckdb_sql.RELEASE_DATASET.replace(
        "AND avg_run_per_theatre > 0", ""
    )
    return unfiltered_sql.replace("ln(avg_run_per_theatre)", f"ln({formula})")


def get_model_inputs(films: pd.DataFrame, score_by_outcome=MODELS):
    """Yield each model's outcome name and input rows, with columns x (score), y (outcome) and z (log budget)."""
    for outcome, score in score_by_outcome.items():
        yield outcome, films.assign(
            x=films[score], y=films[outcome], z=films[BUDGET_COLUMN]
        ).dropna(subset="x")


def fit_ols(df: pd.DataFrame) -> Ols:
    return Ols.of(df.y, df.x, df.z)


def findings(
    films: pd.DataFrame, columns: list[str], score_by_outcome=MODELS
) -> list[dict]:
    records = []
    for outcome, df in get_model_inputs(films, score_by_outcome):
        n = len(df)
        fit = fit_ols(df)
        partial_corr = partial_r(df.x, df.y, df.z)
        stats = dict(
            outcome=outcome,
            score=score_by_outcome[outcome],
            dataset_rows=len(films),
            n=n,
            r=pearson(df.x, df.y),
        )
        stats |= dict(
            partial_r=partial_corr,
            partial_p=correlation_p(partial_corr, n - 2),
            p_score=fit.p(1),
            r_squared=fit.r_squared,
        )
        stats |= zip(["trend_intercept", "trend_slope"], Ols.of(df.y, df.x).beta)
        stats |= zip(["intercept", "coef_score", "coef_budget"], fit.beta)
        records.append({column: stats[column] for column in columns})
    return records


def assert_rows(df, expected_rows, **tolerances) -> None:
    assert_result(
        df,
        [dict(zip(df.columns, row, strict=True)) for row in expected_rows],
        **tolerances,
    )


def test_release_study(spark, folder, tmp_path):
    result = release.release_study(spark, folder, str(tmp_path))
    assert_result(result, findings(dataset(folder), result.columns))
    row_counts = {
        name: Store(spark, tmp_path).read(f"release_{name}").count()
        for name in ("matrices", "ranking", "coefficients")
    }
    assert row_counts == {"matrices": 32, "ranking": 3, "coefficients": 12}


def test_release_study_with_worldwide_run_length(spark, folder, tmp_path):
    sql = with_run_length("worldwide_box_office / theatre_count")
    result = release.release_study_worldwide(spark, folder, str(tmp_path))
    assert_result(result, findings(dataset(folder, sql), result.columns))
    profile_tables = ("preview", "columns", "numeric_summary", "text_summary")
    assert [
        Store(spark, tmp_path).read(f"release_{name}").count()
        for name in profile_tables
    ] == [10, 21, 17, 3]


def test_release_study_from_csv_resumes_after_failure(
    spark, sample, tmp_path, monkeypatch
):
    records = reference_staged_records(sample)
    staged_rows = {
        feed.table: [fields for _, name, fields in records if name == feed.name]
        for feed in FEEDS
    }
    staging_dir = write_tables(
        tmp_path / "staging",
        **staged_rows,
        **{table.name: [] for table in WAREHOUSE_TABLES},
    )
    load_ctes = f"WITH {film_load_sql(False)}, {child_loads_sql('loaded_movie', False)}"
    loaded_rows = {
        table.name: run_duckdb(
            staging_dir, f"{load_ctes} FROM loaded_{table.name}"
        ).to_pylist()
        for table in WAREHOUSE_TABLES
    }
    films = dataset(write_tables(tmp_path / "warehouse", **loaded_rows))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "run_release_study", None)
        end_to_end.release_study_from_csv(spark, sample, str(tmp_path / "run"))
    result = end_to_end.release_study_from_csv(spark, sample, str(tmp_path / "run"))
    assert_result(result, findings(films, result.columns))
    assert Store(spark, tmp_path / "run" / "warehouse").version == 1


def test_release_study_on_natural_keys(spark, sample, tmp_path):
    result = end_to_end.release_study_natural_keys(spark, sample, str(tmp_path / "run"))
    migrated_store = Store(spark, tmp_path / "run" / "warehouse")
    rows_by_table = {
        table.name: migrated_store.read(table.name).toArrow().to_pylist()
        for table in WAREHOUSE_TABLES
    }
    films = dataset(
        write_tables(tmp_path / "tables", **rows_by_table),
        with_run_length("owr_dist / theatre_count"),
    )
    assert_result(result, findings(films, result.columns))


def test_dataset_profile(spark, folder):
    films = run_duckdb(folder, duckdb_sql.RELEASE_DATASET).to_pandas()
    profile = collect_sorted_rows(
        release.release_dataset_profile(spark, folder).drop("data_type")
    )
    assert profile == sorted(
        (column, len(films), non_null_count)
        for column, non_null_count in films.count().items()
    )


def test_legacy_distribution_schema_falls_back_to_opening_per_theatre(spark, awkward):
    source = Store(spark, awkward)
    tables = {
        table.name: source.read(table.name).drop("avg_run_per_theatre")
        for table in WAREHOUSE_TABLES
    }
    films = release.build_release_dataset(Store(spark).publish(tables)).toPandas()
    opening_per_theatre = films.owr_dist.astype(float) / films.theatre_count
    assert films.avg_run_per_theatre.tolist() == pytest.approx(
        opening_per_theatre.tolist()
    )
    assert (
        budget.BudgetFigures.of(
            tables["performance"], tables["distribution"]
        ).run_source
        == "opening_per_theatre"
    )
    with pytest.raises(ValueError, match="theatre_count"):
        budget.BudgetFigures.of(
            tables["performance"], tables["distribution"].drop("theatre_count")
        )


def test_partial_correlations(spark, folder):
    columns = ["outcome", "score", "n", "partial_r", "partial_p", "p_score"]
    assert_rows(
        release.release_study_partials(spark, folder),
        [row.values() for row in findings(dataset(folder), columns)],
    )


def test_coefficients(spark, folder):
    expected = []
    for outcome, df in get_model_inputs(dataset(folder)):
        fit = fit_ols(df)
        margin = t_critical(fit.df) * fit.errors
        for i, term in enumerate(["intercept", MODELS[outcome], BUDGET_COLUMN]):
            beta, std_error = fit.beta[i], fit.errors[i]
            expected.append(
                (
                    outcome,
                    term,
                    len(df),
                    beta,
                    std_error,
                    beta / std_error,
                    fit.p(i),
                    beta - margin[i],
                    beta + margin[i],
                )
            )
    assert_rows(release.release_study_coefficients(spark, folder), expected)


def test_goodness_of_fit(spark, folder):
    expected = []
    for outcome, df in get_model_inputs(dataset(folder)):
        n, fit = len(df), fit_ols(df)
        unexplained_fraction = 1 - fit.r_squared
        log_likelihood = -n / 2 * (math.log(2 * math.pi * fit.sse / n) + 1)
        f_test = (
            fit.r_squared / 2 / (unexplained_fraction / fit.df),
            flush_to_zero(unexplained_fraction ** (fit.df / 2)),
        )
        criteria = (
            log_likelihood,
            6 - 2 * log_likelihood,
            3 * math.log(n) - 2 * log_likelihood,
        )
        expected.append(
            (
                outcome,
                n,
                fit.df,
                fit.r_squared,
                1 - unexplained_fraction * (n - 1) / fit.df,
                *f_test,
                *criteria,
            )
        )
    assert_rows(release.release_study_fit(spark, folder), expected)


def test_diagnostics(spark, folder):
    expected = []
    for outcome, df in get_model_inputs(dataset(folder)):
        fit = fit_ols(df)
        skew, kurtosis = (
            np.mean((fit.residuals / fit.residuals.std()) ** power) for power in (3, 4)
        )
        jarque_bera = len(df) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        durbin_watson = np.square(np.diff(fit.residuals)).sum() / fit.sse
        expected.append(
            (
                outcome,
                len(df),
                skew,
                kurtosis,
                jarque_bera,
                durbin_watson,
                np.linalg.cond(fit.design),
            )
        )
    assert_rows(
        release.release_study_diagnostics(spark, folder).drop(
            "jarque_bera_p", "omnibus", "omnibus_p"
        ),
        expected,
    )


def test_normality_tests(spark, sample):
    result = {
        row.outcome: row
        for row in release.release_study_diagnostics(spark, sample).collect()
    }
    assert result["log_theatre_count"].omnibus == pytest.approx(37.4639872)
    for outcome, df in get_model_inputs(dataset(sample)):
        row = result[outcome]
        assert row.omnibus == pytest.approx(omnibus(fit_ols(df).residuals))
        assert [row.omnibus_p, row.jarque_bera_p] == pytest.approx(
            np.exp([-row.omnibus / 2, -row.jarque_bera / 2])
        )


def test_delivery_comparison_resumes_after_post_load_failure(
    spark, sample, tmp_path, monkeypatch
):
    def collect_study_stats(warehouse_dir: str) -> dict[tuple, tuple]:
        stats = {
            ("budget", row.variable): row[1:]
            for row in budget.budget_study(spark, warehouse_dir).collect()
        }
        for study, job in (
            ("critic", critic.critic_study),
            ("release", release.release_study),
        ):
            rows = job(spark, warehouse_dir).collect()
            stats |= {
                (study, row.outcome): (row.n, row.partial_r, row.partial_p)
                for row in rows
            }
        return stats

    for name in WAREHOUSE_NAMES:
        shutil.copy(f"{sample}/{name}.parquet", tmp_path)
    args = spark, sample, str(tmp_path), str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        for name in ("run_budget_study", "run_critic_study", "run_release_study"):
            patch.setattr(end_to_end, name, lambda *_: 1 / 0)
        end_to_end.compare_studies_after_delivery(*args)
    result = end_to_end.compare_studies_after_delivery(*args)
    before = collect_study_stats(sample)
    after = collect_study_stats(str(tmp_path))
    assert len(before) == 9 and before != after
    assert_rows(result, [(*key, *before[key], *after[key]) for key in before])


def test_critic_study_and_chart_data(spark, folder):
    films = dataset(folder, duckdb_sql.CRITIC_DATASET)
    result = critic.critic_study(spark, folder)
    assert_result(result, findings(films, result.columns, critic.MODELS))

    films = films.assign(
        **{
            name: Ols.of(films[column], films[BUDGET_COLUMN]).residuals
            for column, name in critic.RESIDUALS.items()
        }
    )
    assert_result(
        critic.budget_residuals(spark, folder),
        films[["movie_id", *critic.RESIDUALS.values()]].to_dict("records"),
    )
    expected_points = [
        (chart, i, x_value, Ols.of(films[y], films[x]).beta @ [1, x_value])
        for chart, (x, y) in critic.CHARTS.items()
        for i, x_value in enumerate(np.linspace(films[x].min(), films[x].max(), 100))
    ]
    assert_rows(critic.trend_line_points(spark, folder), expected_points)


def test_critic_model_summaries(spark, folder):
    fits = {
        outcome: fit_ols(df)
        for outcome, df in get_model_inputs(
            dataset(folder, duckdb_sql.CRITIC_DATASET), critic.MODELS
        )
    }
    term_names = ["intercept", "criticscore_mean", BUDGET_COLUMN]
    expected_terms = [
        (outcome, *term)
        for outcome, fit in fits.items()
        for term in zip(term_names, fit.beta, fit.errors)
    ]
    assert_rows(
        critic.critic_study_coefficients(spark, folder).select(
            "outcome", "term", "estimate", "std_error"
        ),
        expected_terms,
    )
    diagnostics = critic.critic_study_model_checks(spark, folder).select(
        "outcome", "r_squared", "condition_number"
    )
    assert_rows(
        diagnostics,
        [
            (outcome, fit.r_squared, np.linalg.cond(fit.design))
            for outcome, fit in fits.items()
        ],
    )


def test_yearly_models_and_cross_validation(spark, folder):
    expected_yearly, expected_folds = [], []
    for outcome, df in get_model_inputs(dataset(folder)):
        for year, test_df in df.groupby("year"):
            fit, train_df = fit_ols(test_df), df[df.year != year]
            is_estimable = len(test_df) > 3 and np.linalg.matrix_rank(fit.design) == 3
            estimates = (
                [*fit.beta, fit.errors[1], fit.r_squared]
                if is_estimable
                else [None] * 5
            )
            expected_yearly.append((outcome, year, len(test_df), *estimates))
            predictions = (
                fit.design[:, ::2] @ Ols.of(train_df.y, train_df.z).beta,
                fit.design @ fit_ols(train_df).beta,
            )
            rmse_values = (
                math.sqrt(np.mean((y_pred - fit.y) ** 2)) for y_pred in predictions
            )
            expected_folds.append(
                (outcome, year, len(train_df), len(test_df), *rmse_values)
            )
    assert_rows(robustness.fit_models_by_release_year(spark, folder), expected_yearly)
    assert_rows(robustness.cross_validate_models(spark, folder), expected_folds)


def test_influential_films(spark, folder):
    expected = []
    for outcome, df in get_model_inputs(dataset(folder)):
        fit = fit_ols(df)
        leverage = np.square(np.linalg.qr(fit.design).Q).sum(axis=1)
        cooks_distance = (
            fit.residuals**2 * leverage / (3 * fit.sse / fit.df * (1 - leverage) ** 2)
        )
        expected += [
            (outcome, *film_stats)
            for film_stats in zip(df.movie_id, fit.residuals, leverage, cooks_distance)
            if film_stats[-1] > 4 / len(df)
        ]
    assert_rows(robustness.influential_films(spark, folder), expected)


def test_huber_models(spark, folder):
    expected = []
    for outcome, df in get_model_inputs(dataset(folder)):
        fit = fit_ols(df)
        threshold = 1.345 * math.sqrt(fit.sse / fit.df)
        beta = fit.beta
        for _ in range(300):
            sqrt_weights = np.sqrt(
                threshold / np.maximum(np.abs(fit.y - fit.design @ beta), threshold)
            )
            beta = Ols(fit.y * sqrt_weights, fit.design * sqrt_weights[:, None]).beta
        expected.append((outcome, len(df), threshold, *beta))
    assert_rows(robustness.robust_release_models(spark, folder), expected)


def test_window_sensitivity_and_window_parameters(spark, folder):
    films = dataset(folder).set_index("movie_id")
    expected = {}
    for review_source, bounds in robustness.WINDOW_GRID.items():
        scores = (
            read_pandas(folder, review_source.table)
            .dropna(subset="idvscore")
            .join(films.reldate, "movie_id", "inner")
        )
        day_offsets = pd.to_timedelta(
            scores[review_source.date_column] - scores.reldate
        ).dt.days
        for window, outcome in product(
            product(*bounds), (y for y, x in MODELS.items() if x == review_source.mean)
        ):
            window_scores = scores[day_offsets.between(*window)]
            df = films.join(
                window_scores.groupby("movie_id").idvscore.mean(), how="inner"
            )
            expected[outcome, *window] = (
                len(df),
                len(window_scores),
                partial_r(df.idvscore, df[outcome], df[BUDGET_COLUMN]),
            )
    assert_rows(
        robustness.window_sensitivity(spark, folder),
        [key + values for key, values in expected.items()],
    )

    review_counts = release.release_study_dataset(
        spark, folder, 14, 0, 7, 56
    ).selectExpr("sum(critics_n)", "sum(users_n)")
    assert collect_sorted_rows(review_counts) == [
        (
            expected["log_theatre_count", -14, 0][1],
            expected["log_mult_after_opening", 8, 56][1],
        )
    ]


def test_bootstrap_approximates_numpy_resampling(spark, sample):
    result = (
        robustness.bootstrap_partials(spark, sample).toPandas().set_index("outcome")
    )
    for outcome, df in get_model_inputs(dataset(sample)):
        points = df[["x", "y", "z"]].to_numpy()
        resample_indices = np.random.default_rng(0).integers(
            len(points), size=(2000, len(points))
        )
        replicates = [partial_r(*points[indices].T) for indices in resample_indices]
        row = result.loc[outcome]
        std_error = np.std(replicates)
        assert (row.n, row.r) == pytest.approx((len(points), partial_r(*points.T)))
        assert row.std_error == pytest.approx(std_error, rel=0.2)
        assert [row.ci_low, row.ci_high] == pytest.approx(
            np.quantile(replicates, [0.025, 0.975]), abs=0.7 * std_error
        )


def test_scatter_sample(spark, folder):
    films = dataset(folder, duckdb_sql.CRITIC_DATASET).set_index("movie_id")
    sample_df = critic.scatter_sample(spark, folder).toPandas()
    assert sample_df.movie_id.is_unique and sample_df.weight.sum() == pytest.approx(
        len(films)
    )
    assert sample_df.criticscore_mean.tolist() == pytest.approx(
        films.criticscore_mean[sample_df.movie_id].tolist()
    )
    for year, stratum_size in films.year.value_counts().items():
        assert sorted(sample_df.draw[sample_df.release_year == year]) == list(
            range(1, min(stratum_size, 20) + 1)
        )
    margin = 5 * films.criticscore_mean.std() / math.sqrt(len(sample_df))
    weighted_mean = np.average(sample_df.criticscore_mean, weights=sample_df.weight)
    assert weighted_mean == pytest.approx(films.criticscore_mean.mean(), abs=margin)


def test_opening_revenue_forecast_outperforms_ols_baseline(spark, sample):
    films = dataset(sample).set_index("movie_id")
    predictions = (
        forecasts.predict_opening_revenue(spark, sample)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    train_fit, test_fit = (
        Ols.of(
            split_df.log_opening_weekend_revenue,
            split_df.log_theatre_count,
            split_df[BUDGET_COLUMN],
        )
        for split_df in (films[films.year < 2020], films[films.year >= 2020])
    )
    assert predictions.actual.tolist() == pytest.approx(test_fit.y)
    assert np.linalg.norm(predictions.predicted - predictions.actual) < np.linalg.norm(
        test_fit.design @ train_fit.beta - test_fit.y
    )


def test_long_run_forecast_auc_is_comparable_to_user_score_baseline(spark, sample):
    def compute_roc_auc(score: pd.Series) -> float:
        return (
            np.sign(
                score[predictions.long_run].to_numpy()[:, None]
                - score[~predictions.long_run].to_numpy()
            ).mean()
            / 2
            + 0.5
        )

    films = dataset(sample).dropna(subset="userscore_mean").set_index("movie_id")
    run_lengths = films.avg_run_per_theatre.astype(float)
    predictions = (
        forecasts.predict_long_run(spark, sample)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    assert (
        predictions.long_run.to_dict()
        == (
            run_lengths[films.year >= 2020] > run_lengths[films.year < 2020].median()
        ).to_dict()
    )
    assert predictions.probability.between(0, 1).all()
    assert (
        compute_roc_auc(predictions.probability)
        > compute_roc_auc(films.userscore_mean[predictions.index]) - 0.05
    )


@pytest.mark.parametrize("training_films", [0, 1, 3])
def test_forecasts_handle_empty_or_small_training_sets(spark, tmp_path, training_films):
    release_dates = dict(enumerate(["2021-01-01", *["2010-01-01"] * training_films]))
    folder = write_tables(
        tmp_path,
        movie=[
            (i, str(i), str(i), release_date)
            for i, release_date in release_dates.items()
        ],
        performance=[(i, 5, 5, 5) for i in release_dates],
        distribution=[(i, 5 + i, 5, 5) for i in release_dates],
        user_reviews=[
            (i, i, "ann", release_date[:-1] + "9", 7)
            for i, release_date in release_dates.items()
        ],
        expert_reviews=[],
    )
    ((prediction,),) = collect_sorted_rows(
        forecasts.predict_opening_revenue(spark, folder), "predicted"
    )
    assert math.isfinite(prediction) if training_films else prediction is None
    assert collect_sorted_rows(forecasts.predict_long_run(spark, folder)) == (
        [(0, False, 0)] if training_films else []
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (release.release_study_worldwide, 4),
        (release.release_study_coefficients, 12),
        (critic.critic_study, 2),
        (critic.trend_line_points, 0),
        (robustness.window_sensitivity, 36),
        (robustness.cross_validate_models, 0),
        (robustness.influential_films, 0),
        (robustness.robust_release_models, 4),
        (robustness.bootstrap_partials, 4),
    ],
)
def test_empty_input_returns_null_statistics(spark, empty, job, rows):
    result = job(spark, empty).collect()
    assert len(result) == rows
    assert all(
        row.n == 0 and not any(isinstance(value, float) for value in row)
        for row in result
    )
