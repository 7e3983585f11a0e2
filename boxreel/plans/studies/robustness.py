"""Robustness checks for the release study: sensitivity to score windows, release years and outliers."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, null_unless, project, union_all
from boxreel.functions.sql import array_of, literal, stack_rows
from boxreel.operators.moments import Moments
from boxreel.operators.regression import Fit
from boxreel.operators.robust import huber_regression
from boxreel.operators.sampling import bootstrap_moments
from boxreel.plans.studies.models import LOG_BUDGET
from boxreel.plans.studies.release_data import (
    MODELS,
    get_outcome_columns,
    build_release_dataset,
    build_release_models,
)
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.runtime import materialize, create_small_table
from boxreel.sources.store import Store

# Candidate window start and end offsets, in days from release. Every combination is evaluated.
WINDOW_GRID = {
    CRITIC_WINDOW: ((-14, -7, -3), (0, 3, 7)),
    USER_WINDOW: ((1, 4, 8), (14, 28, 56)),
}


def _compute_window_points(
    films: DataFrame, reviews: DataFrame, side: ScoreWindow
) -> DataFrame:
    """Compute one data point per film, window and outcome in a single scan of the reviews."""
    first_days, last_days = WINDOW_GRID[side]
    windows = list(product(first_days, last_days))
    outcomes = get_outcome_columns(side)

    def score_struct_sql(start: int, end: int) -> str:
        n, total = (
            f"sum(IF(day_offset BETWEEN {start} AND {end}, {column}, 0))"
            for column in ("n", "total")
        )
        return f"struct({start} AS first_day, {end} AS last_day, try_divide({total}, {n}) AS x, {n} AS reviews)"

    scores = side.dated_scores(reviews, films).where(
        f"day_offset BETWEEN {min(first_days)} AND {max(last_days)}"
    )
    per_film = aggregate(
        scores,
        ["movie_id"],
        windows=array_of(score_struct_sql(*window) for window in windows),
    )
    per_outcome = per_film.join(films, "movie_id").selectExpr(
        "windows",
        f"{LOG_BUDGET} AS z",
        stack_rows([(literal(y), y) for y in outcomes], "outcome, y"),
    )
    grid_df = create_small_table(
        films.sparkSession,
        [(outcome, *window, 0) for outcome, window in product(outcomes, windows)],
        "outcome string, first_day int, last_day int, reviews bigint",
    )
    points = per_outcome.selectExpr("outcome", "y", "z", "inline(windows)")
    return points.unionByName(grid_df, allowMissingColumns=True)


def window_sensitivity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the release study's partial correlations for nine critic and nine user windows."""
    store = Store(spark, warehouse)
    films = materialize(
        build_release_dataset(store, windows=()).select(
            "movie_id", "reldate", LOG_BUDGET, *MODELS
        )
    )
    reviews = store.read_by_name(window.table for window in WINDOW_GRID)
    points = union_all(
        _compute_window_points(films, reviews[window.table], window)
        for window in WINDOW_GRID
    )
    moments = Moments.of(
        points,
        ["x", "z", "y"],
        ["outcome", "first_day", "last_day"],
        reviews="sum(reviews)",
    )
    return project(
        moments.table,
        *moments.by,
        "n",
        "reviews",
        partial_r=moments.partial_r("x", "y", "z"),
    )


def fit_models_by_release_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit the four regressions separately for each release year."""
    fit = Fit.of(
        build_release_models(Store(spark, warehouse)).yearly_moments(), "y", ["x", "z"]
    )
    slopes = {
        "coef_score": fit.coefficient("x"),
        "coef_budget": fit.coefficient("z"),
        "se_score": fit.std_error("x"),
    }
    estimate_columns = ["intercept", *slopes, "r_squared"]
    models = null_unless(
        derive(fit.table, **slopes),
        "df_resid > 0 AND r_squared IS NOT NULL",
        estimate_columns,
    )
    return models.select(*fit.by, "n", *estimate_columns)


def cross_validate_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run leave-one-year-out cross-validation for the budget-only and budget-plus-score models.

    All folds are trained and scored from the yearly moments, so the films are read only once.
    """
    yearly_moments = (
        build_release_models(Store(spark, warehouse)).yearly_moments().stored()
    )
    train_moments = yearly_moments.of_other_folds("release_year").stored()
    fold_keys = list(yearly_moments.by)
    budget_errors = (
        Fit.of(train_moments, "y", ["z"])
        .errors_on(yearly_moments)
        .withColumnRenamed("rmse", "rmse_budget")
    )
    full_errors = project(
        Fit.of(train_moments, "y", ["x", "z"]).errors_on(yearly_moments),
        *fold_keys,
        rmse_full="rmse",
    )
    return null_unless(
        budget_errors.join(full_errors, fold_keys),
        "n_train > 3 AND rmse_full IS NOT NULL",
        ["rmse_budget", "rmse_full"],
    )


def influential_films(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return films whose Cook's distance exceeds 4/n in a regression, such as those with misparsed amounts."""
    models = build_release_models(Store(spark, warehouse), reread=True)
    influential_df = models.fit.residuals(models.rows).where("cooks_distance * n > 4")
    return influential_df.select(
        "outcome", "movie_id", "residual", "leverage", "cooks_distance"
    )


def robust_release_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refit the four regressions with Huber loss to downweight outliers in the outcome."""
    models = build_release_models(Store(spark, warehouse), reread=True)
    huber_df = huber_regression(models.rows, models.fit)
    return project(
        huber_df,
        "outcome",
        "n",
        "threshold",
        "intercept",
        coef_score="slopes[0]",
        coef_budget="slopes[1]",
    )


def bootstrap_partials(
    spark: SparkSession, warehouse: str, replicates: int = 400, seed: int = 0
) -> DataFrame:
    """Bootstrap standard errors and 95% confidence intervals for the partial correlations; normality is not assumed."""
    models = build_release_models(Store(spark, warehouse), reread=True)
    resamples = bootstrap_moments(
        models.rows.where("x IS NOT NULL"), models.moments, "movie_id", replicates, seed
    )
    partial_r = resamples.partial_r("x", "y", "z")
    agg_exprs = {
        "std_error": "stddev_samp(r)",
        "ci_low": "percentile(r, 0.025)",
        "ci_high": "percentile(r, 0.975)",
    }
    intervals = aggregate(
        derive(resamples.table, r=partial_r), ["outcome"], **agg_exprs
    )
    observed_df = project(models.moments.table, "outcome", "n", r=partial_r)
    return null_unless(
        observed_df.join(intervals, "outcome", "left"), "r IS NOT NULL", agg_exprs
    )
