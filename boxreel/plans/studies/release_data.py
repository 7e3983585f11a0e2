"""Build the dataset and models for the release study."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from boxreel.functions.frames import derive
from boxreel.plans.studies.models import LOG_BUDGET, ScoreModels, with_log_columns
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import DISTRIBUTION, MOVIE, PERFORMANCE
from boxreel.sources.store import Snapshot

# Maps each outcome to the score column used as its predictor.
MODELS = {
    "log_theatre_count": CRITIC_WINDOW.mean,
    "log_opening_weekend_revenue": CRITIC_WINDOW.mean,
    "log_avg_run_per_theatre": USER_WINDOW.mean,
    "log_mult_after_opening": USER_WINDOW.mean,
}
# SQL expressions for the supported measures of theatrical run length.
RUN_LENGTHS = {
    "stored": "avg_run_per_theatre",
    "opening_per_theatre": "try_divide(double(owr_dist), theatre_count)",
    "worldwide_per_theatre": "try_divide(double(worldwide_box_office), theatre_count)",
}

_MEASURES = (
    "theatre_count",
    "owr_dist",
    "avg_run_per_theatre",
    "production_budget",
    "worldwide_box_office",
)
_LOG_TRANSFORM_COLUMNS = (
    "theatre_count",
    "opening_weekend_revenue",
    "production_budget",
    "avg_run_per_theatre",
    "mult_after_opening",
)
ALL_POSITIVE_FILTER = " AND ".join(f"{measure} > 0" for measure in _MEASURES)


def get_outcome_columns(window: ScoreWindow) -> list[str]:
    return [outcome for outcome, score in MODELS.items() if score == window.mean]


def join_film_figures(
    warehouse: Snapshot,
    windows: Sequence[ScoreWindow],
    run_source: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join films to the distribution and performance tables with join type ``how``, then left join their scores.

    ``owr_dist`` and ``owr_perf`` are the opening weekend revenues from those two tables.
    ``run_source`` is a key of ``RUN_LENGTHS``. It defaults to the stored run length, falling back
    to opening revenue per theatre if the distribution table has no such column.
    """
    read_tasks = [
        partial(warehouse.read, table.name)
        for table in (MOVIE, PERFORMANCE, DISTRIBUTION)
    ]
    read_tasks += [partial(window.read, warehouse) for window in windows]
    films, performance, distribution, *review_dfs = run_in_parallel(
        warehouse.spark, read_tasks
    )
    distribution = distribution.withColumnRenamed("opening_weekend_revenue", "owr_dist")
    performance = performance.withColumnRenamed("opening_weekend_revenue", "owr_perf")
    run_source = run_source or (
        "stored"
        if "avg_run_per_theatre" in distribution.columns
        else "opening_per_theatre"
    )

    figures = films.join(distribution, "movie_id", how).join(
        performance, "movie_id", how
    )
    figures = derive(figures, avg_run_per_theatre=RUN_LENGTHS[run_source])
    figures = figures.select(*MOVIE.columns, *_MEASURES, "owr_perf")
    for window, review_df in zip(windows, review_dfs):
        figures = figures.join(window.scores(review_df, films), "movie_id", "left")
    return figures


def build_release_dataset(
    warehouse: Snapshot,
    windows: Sequence[ScoreWindow] = (CRITIC_WINDOW, USER_WINDOW),
    run_source: str | None = None,
) -> DataFrame:
    """Filter ``join_film_figures`` to positive measures and add the post-opening multiplier and log columns."""
    valid_df = derive(
        join_film_figures(warehouse, windows, run_source).where(
            f"{ALL_POSITIVE_FILTER} AND owr_perf IS NOT NULL"
        ),
        opening_weekend_revenue="owr_dist",
        mult_after_opening="try_divide(double(worldwide_box_office), owr_dist)",
    )
    return with_log_columns(valid_df, *_LOG_TRANSFORM_COLUMNS)


def build_release_models(warehouse: Snapshot, reread: bool = False) -> ScoreModels:
    """Build the four models with the default windows. Set ``reread`` to materialize the dataset for reuse."""
    dataset = build_release_dataset(warehouse).select(
        "movie_id", "reldate", LOG_BUDGET, CRITIC_WINDOW.mean, USER_WINDOW.mean, *MODELS
    )
    return ScoreModels(materialize(dataset) if reread else dataset, MODELS)
