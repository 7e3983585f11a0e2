"""Release study: test whether critic scores predict a film's opening and user scores its later performance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.functions.sql import all_not_null, array_of, literal
from boxreel.operators.correlation import (
    correlation_matrix_long,
    partial_test,
    rank_variables,
)
from boxreel.operators.moments import Moments
from boxreel.operators.profiling import column_profile, numeric_summary, text_summary
from boxreel.plans.studies.models import LOG_BUDGET, ScoreModels
from boxreel.plans.studies.release_data import (
    ALL_POSITIVE_FILTER,
    MODELS,
    join_film_figures,
    get_outcome_columns,
    build_release_dataset,
    build_release_models,
)
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import MOVIE
from boxreel.sources.store import Store

BLOCKS = {"opening": CRITIC_WINDOW, "sustaining": USER_WINDOW}
_RESULT_COLUMNS = (
    "outcome",
    "score",
    "dataset_rows",
    "n",
    "r",
    "partial_r",
    "partial_p",
    "coef_score",
    "p_score",
    "r_squared",
)
# Filters a film must pass, in order, to be included in all four models.
_STAGE_FILTERS = (
    "true",
    all_not_null(["theatre_count", "owr_dist"]),
    all_not_null(["production_budget", "worldwide_box_office", "owr_perf"]),
    all_not_null(["avg_run_per_theatre"]),
    ALL_POSITIVE_FILTER,
    all_not_null([CRITIC_WINDOW.mean]),
    all_not_null([USER_WINDOW.mean]),
)


def _compute_block_matrix(dataset: DataFrame, side: ScoreWindow) -> DataFrame:
    return correlation_matrix_long(
        Moments.of(dataset, [side.mean, *get_outcome_columns(side), LOG_BUDGET])
    )


def _compute_correlation_matrices(dataset: DataFrame) -> DataFrame:
    return union_labelled(
        "block",
        {
            block: _compute_block_matrix(dataset, window)
            for block, window in BLOCKS.items()
        },
    )


def _rank_by_critic_correlation(dataset: DataFrame) -> DataFrame:
    pairs = _compute_block_matrix(dataset, CRITIC_WINDOW).where(
        f"col_x = {literal(CRITIC_WINDOW.mean)} AND col_y != col_x"
    )
    correlations = project(pairs, "n", "r", variable="col_y", abs_r="abs(r)")
    return rank_variables(correlations, "abs_r", "variable").select(
        "variable", "rank", "n", "r", "abs_r"
    )


def _preview(dataset: DataFrame, rows: int = 10) -> DataFrame:
    return dataset.orderBy("url", "movie_id").limit(rows)


def _numeric_summary(dataset: DataFrame) -> DataFrame:
    return numeric_summary(
        dataset, [column for column in dataset.columns if column not in MOVIE.columns]
    )


def run_release_study(
    dataset: DataFrame, output: Store, with_profile: bool = False
) -> DataFrame:
    """Write the dataset and all derived results to tables prefixed with ``release_``."""
    report_builders = {
        "release_matrices": _compute_correlation_matrices,
        "release_ranking": _rank_by_critic_correlation,
    }
    if with_profile:
        report_builders |= {
            "release_preview": _preview,
            "release_columns": column_profile,
            "release_numeric_summary": _numeric_summary,
            "release_text_summary": partial(
                text_summary, columns=["url", "title", "reldate"]
            ),
        }
    with output.new_version() as draft:
        films = draft.write("release_dataset", dataset)

        def write_models() -> None:
            models = ScoreModels(films, MODELS)
            draft.write_all(
                {
                    "release_findings": models.findings().select(*_RESULT_COLUMNS),
                    **models.reports("release"),
                }
            )

        reports = {
            name: partial(build_report, films)
            for name, build_report in report_builders.items()
        }
        run_in_parallel(draft.spark, [write_models, partial(draft.write_all, reports)])
    return output.read("release_findings")


def release_study_dataset(
    spark: SparkSession,
    warehouse: str,
    critics_before: int = 7,
    critics_after: int = 3,
    users_start_after: int = 3,
    users_end_after: int = 28,
) -> DataFrame:
    """Return each film's box-office figures, critic scores around release and user scores after release.

    Window bounds are in days from the release date. All are inclusive except ``users_start_after``.
    """
    windows = [
        CRITIC_WINDOW.between(-critics_before, critics_after),
        USER_WINDOW.between(users_start_after + 1, users_end_after),
    ]
    return build_release_dataset(Store(spark, warehouse), windows)


def release_study(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    critics_before: int = 7,
    critics_after: int = 3,
    users_start_after: int = 3,
    users_end_after: int = 28,
) -> DataFrame:
    """Run the release study and return one result row for each of its four outcomes.

    Writes the dataset, both correlation matrices, the ranking, the partial correlations and the model summaries.
    """
    dataset = release_study_dataset(
        spark,
        warehouse,
        critics_before,
        critics_after,
        users_start_after,
        users_end_after,
    )
    return run_release_study(dataset, Store(spark, output))


def release_study_worldwide(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run the release study with worldwide revenue per theatre as run length, and profile its dataset."""
    dataset = build_release_dataset(
        Store(spark, warehouse), run_source="worldwide_per_theatre"
    )
    return run_release_study(dataset, Store(spark, output), with_profile=True)


def release_study_matrices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return correlation matrices for the opening and sustaining blocks, using each block's complete cases."""
    return _compute_correlation_matrices(
        build_release_models(Store(spark, warehouse), reread=True).dataset
    )


def critic_alignment_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the opening variables by absolute correlation with the critic score."""
    return _rank_by_critic_correlation(
        build_release_dataset(Store(spark, warehouse), [CRITIC_WINDOW])
    )


def release_study_partials(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return partial correlations of critic and user scores with the four outcomes, controlling for budget."""
    return partial_test(build_release_models(Store(spark, warehouse)).moments)


def release_study_coefficients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the four models' coefficients with standard errors, significance tests and 95% confidence intervals."""
    return build_release_models(Store(spark, warehouse)).coefficients()


def release_study_fit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return goodness-of-fit statistics for the four regressions."""
    return build_release_models(Store(spark, warehouse)).statistics()


def release_study_diagnostics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return normality, autocorrelation (in ``movie_id`` order) and conditioning diagnostics for the four models."""
    return build_release_models(Store(spark, warehouse), reread=True).diagnostics()


def describe_numeric(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles for each release dataset measure."""
    return _numeric_summary(
        materialize(build_release_dataset(Store(spark, warehouse)).drop(*MOVIE.columns))
    )


def release_dataset_preview(
    spark: SparkSession, warehouse: str, rows: int = 10
) -> DataFrame:
    """Return the first rows of the release dataset, ordered by url."""
    return _preview(build_release_dataset(Store(spark, warehouse)), rows)


def release_dataset_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the data type, row count and non-null count for each column of the release dataset."""
    profile = column_profile(build_release_dataset(Store(spark, warehouse)))
    return profile.select("column_name", "data_type", "row_count", "non_null")


def release_study_attrition(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the remaining and dropped film counts and the mean budget after each filter stage.

    Stage 1 includes all films. Later stages cumulatively require distribution figures (2), performance
    figures (3), a run length (4), positive figures (5), a critic score (6) and a user score (7).
    """
    cumulative_filters = [
        " AND ".join(_STAGE_FILTERS[: stage + 1])
        for stage in range(len(_STAGE_FILTERS))
    ]
    totals = aggregate(
        join_film_figures(
            Store(spark, warehouse), (CRITIC_WINDOW, USER_WINDOW), how="left"
        ),
        [],
        counts=array_of(f"count_if({condition})" for condition in cumulative_filters),
        budgets=array_of(
            f"avg(double(production_budget)) FILTER (WHERE {condition})"
            for condition in cumulative_filters
        ),
    )
    return project(
        derive(totals, i=f"explode(sequence(0, {len(cumulative_filters) - 1}))"),
        stage="i + 1",
        films="counts[i]",
        lost="counts[greatest(i - 1, 0)] - counts[i]",
        mean_budget="budgets[i]",
    )
