"""Critic study: test whether critic scores predict a film's opening, controlling for budget."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import derive, project
from boxreel.functions.sql import literal, stack_rows
from boxreel.operators.correlation import correlation_matrix_wide
from boxreel.operators.moments import Moments
from boxreel.operators.regression import net_of, compute_trend_points
from boxreel.operators.sampling import stratified_sample
from boxreel.plans.studies.models import LOG_BUDGET, ScoreModels, with_log_columns
from boxreel.plans.studies.scores import CRITIC_WINDOW, all_time_scores
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import DISTRIBUTION, MOVIE, PERFORMANCE
from boxreel.sources.store import Snapshot, Store

MODELS = {
    "log_theatre_count": CRITIC_WINDOW.mean,
    "log_opening_weekend_revenue": CRITIC_WINDOW.mean,
}
RESIDUALS = {
    CRITIC_WINDOW.mean: "critic_residual",
    "log_theatre_count": "theatre_residual",
    "log_opening_weekend_revenue": "opening_residual",
}
# The (x, y) columns of each scatter chart.
CHARTS = {
    "theatres": (CRITIC_WINDOW.mean, "log_theatre_count"),
    "opening": (CRITIC_WINDOW.mean, "log_opening_weekend_revenue"),
    "theatres_partial": ("critic_residual", "theatre_residual"),
    "opening_partial": ("critic_residual", "opening_residual"),
}
_RESULT_COLUMNS = (
    "outcome",
    "n",
    "r",
    "trend_slope",
    "trend_intercept",
    "partial_r",
    "partial_p",
    "intercept",
    "coef_score",
    "coef_budget",
    "p_score",
    "r_squared",
)


def _build_dataset(warehouse: Snapshot) -> DataFrame:
    films, performance, distribution, reviews = warehouse.read_all(
        MOVIE.name, PERFORMANCE.name, DISTRIBUTION.name, CRITIC_WINDOW.table
    )
    measures = ["theatre_count", "opening_weekend_revenue", "production_budget"]
    figures = project(
        distribution.alias("d").join(performance.alias("p"), "movie_id"),
        "movie_id",
        "theatre_count",
        opening_weekend_revenue="coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue)",
        production_budget="production_budget",
    ).where(" AND ".join(f"{measure} > 0" for measure in measures))
    scores = all_time_scores(reviews, CRITIC_WINDOW).drop(CRITIC_WINDOW.count)
    return with_log_columns(
        films.select(*MOVIE.columns).join(figures, "movie_id").join(scores, "movie_id"),
        *measures,
    )


def critic_study_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return films with a critic score and positive theatre count, opening revenue and budget, adding log columns."""
    return _build_dataset(Store(spark, warehouse))


def build_critic_models(warehouse: Snapshot) -> ScoreModels:
    return ScoreModels(_build_dataset(warehouse), MODELS)


def _compute_moments(dataset: DataFrame) -> Moments:
    return Moments.of(dataset, [*RESIDUALS, LOG_BUDGET])


def _materialize_measures(spark: SparkSession, warehouse: str) -> DataFrame:
    return materialize(
        critic_study_dataset(spark, warehouse).select(
            "movie_id", "reldate", *RESIDUALS, LOG_BUDGET
        )
    )


def _with_residuals(films: DataFrame) -> DataFrame:
    return net_of(films, _compute_moments(films), LOG_BUDGET, RESIDUALS)


def _compute_trend_lines(residuals: DataFrame) -> DataFrame:
    stack_expr = stack_rows(
        [(literal(chart), x, y) for chart, (x, y) in CHARTS.items()], "chart, x, y"
    )
    return compute_trend_points(residuals.selectExpr(stack_expr), ["chart"])


def run_critic_study(warehouse: Snapshot, output: Store) -> DataFrame:
    with output.new_version() as draft:
        write_dataset = partial(draft.write, "critic_dataset")
        dataset, moments = Moments.while_writing(
            write_dataset, _build_dataset(warehouse), [*RESIDUALS, LOG_BUDGET]
        )

        def write_models() -> None:
            models = ScoreModels(dataset, MODELS, moments)
            draft.write_all(
                {
                    "critic_findings": models.findings().select(*_RESULT_COLUMNS),
                    **models.reports("critic"),
                }
            )

        def write_charts() -> None:
            residuals = net_of(dataset, moments, LOG_BUDGET, RESIDUALS)
            chart_tables = {
                "critic_grid": correlation_matrix_wide(moments),
                "critic_residuals": residuals.select("movie_id", *RESIDUALS.values()),
                "critic_trend_lines": lambda: _compute_trend_lines(residuals),
            }
            draft.write_all(chart_tables)

        run_in_parallel(draft.spark, [write_models, write_charts])
    return output.read("critic_findings")


def critic_study(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run the critic study and return one result row each for theatre count and opening revenue.

    Writes the dataset, its correlation matrix, the data for the four charts and both model
    summaries to tables prefixed with ``critic_``. ``n`` is the dataset's row count.
    """
    return run_critic_study(Store(spark, warehouse), Store(spark, output))


def critic_study_coefficients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return both regressions' coefficients with standard errors, significance tests and 95% confidence intervals."""
    return build_critic_models(Store(spark, warehouse)).coefficients()


def critic_study_model_checks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return goodness-of-fit statistics and residual diagnostics for the critic study's two regressions."""
    models = ScoreModels(_materialize_measures(spark, warehouse), MODELS)
    return models.statistics().join(models.diagnostics().drop("n"), "outcome")


def correlation_grid(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the labelled correlation matrix for the critic study's heatmap."""
    return correlation_matrix_wide(
        _compute_moments(critic_study_dataset(spark, warehouse))
    )


def budget_residuals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return per-film residuals of critic score, log theatre count and log opening revenue regressed on log budget."""
    return _with_residuals(_materialize_measures(spark, warehouse)).select(
        "movie_id", *RESIDUALS.values()
    )


def trend_line_points(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return 100 points along the fitted line of each of the critic study's four scatter charts."""
    return _compute_trend_lines(
        _with_residuals(_materialize_measures(spark, warehouse))
    )


def scatter_sample(
    spark: SparkSession, warehouse: str, per_year: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of films for the scatter charts, stratified by release year, with sampling weights."""
    films = derive(
        _materialize_measures(spark, warehouse), release_year="year(reldate)"
    )
    sample_df = stratified_sample(films, "release_year", "movie_id", per_year, seed)
    return sample_df.selectExpr(
        "release_year",
        "draw",
        "stratum_rows AS year_films",
        "weight",
        "movie_id",
        *RESIDUALS,
    )
