"""Incremental scores, review volumes and statistical tests. Each batch updates running totals and writes only changed rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.functions.sql import all_not_null, literal
from boxreel.operators.changes import compute_updated_totals
from boxreel.operators.joins import prefilter_by_keys
from boxreel.plans.studies.budget import BudgetFigures, budget_moments, budget_tests
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.plans.warehouse.children import USER_REVIEW_LOAD
from boxreel.runtime import materialize
from boxreel.schemas import DISTRIBUTION, MOVIE, PERFORMANCE, USER_FEED
from boxreel.sources.layout import Layout, materialize_with_months
from boxreel.sources.store import Transaction
from boxreel.streaming.job import StreamJob
from boxreel.streaming.pace import Pace

_REVIEW_SOURCES = (CRITIC_WINDOW, USER_WINDOW)
_SCORE_SCHEMA = "movie_id bigint, " + ", ".join(
    f"{s.total} bigint, {s.count} bigint, {s.mean} double" for s in _REVIEW_SOURCES
)
_METRIC_TABLES = (PERFORMANCE.name, DISTRIBUTION.name)
_BUDGET_TEST_SCHEMA = "variable string, n bigint, r double, p double"
_REVIEW_KEY = ["url", "reviewer", "datep"]
_REVIEW_SCHEMA = "url string, reviewer string, datep date, idvscore int"
_MONTHLY_LAYOUT = Layout(tuple(_REVIEW_KEY), day="datep")
_WEEK_KEY = ["url", "week_start"]
_WEEKLY_SCHEMA = "url string, week_start date, reviews bigint, scored bigint, score_sum bigint, mean_score double"


def _update_scores(films: DataFrame, batch: DataFrame, draft: Transaction) -> None:
    source_totals = [
        side.totals(batch.where(batch.source == side.source), films)
        for side in _REVIEW_SOURCES
    ]
    deltas = materialize(union_all(source_totals, allow_missing=True))
    totals = compute_updated_totals(
        draft.read("window_scores").drop(CRITIC_WINDOW.mean, USER_WINDOW.mean),
        deltas,
        ["movie_id"],
    )
    draft.upsert(
        "window_scores",
        USER_WINDOW.with_mean(CRITIC_WINDOW.with_mean(totals)),
        ["movie_id"],
    )


def _tag_review_source(side: ScoreWindow, reviews: DataFrame) -> DataFrame:
    return project(
        reviews, "movie_id", side.date_column, "idvscore", source=literal(side.source)
    )


def stream_window_scores(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each film's opening critic score and post-opening user score in ``window_scores``."""
    job = StreamJob(spark, "window_scores", source, output, pace)
    transforms = {
        side.table: partial(_tag_review_source, side) for side in _REVIEW_SOURCES
    }
    job.prepare(list(transforms), created={"window_scores": _SCORE_SCHEMA})
    tables = job.follow(
        transforms, partial(_update_scores, job.source.read(MOVIE.name))
    )
    return tables.read("window_scores").select(
        "movie_id",
        CRITIC_WINDOW.mean,
        CRITIC_WINDOW.count,
        USER_WINDOW.mean,
        USER_WINDOW.count,
    )


def _join_new_figures(batch: DataFrame, draft: Transaction) -> BudgetFigures:
    """Return the performance/distribution pairs completed by this batch. Buffer unmatched rows in ``waiting_figures``."""
    batch = materialize(batch)
    if not draft.has("waiting_figures"):
        draft.create_empty("waiting_figures", batch.schema.toDDL())
    pending = batch.unionByName(
        prefilter_by_keys(draft.read("waiting_figures"), batch, ["movie_id"])
    )
    aggregations = {name: f"any_value({name}, true)" for name in _METRIC_TABLES}
    films = materialize(aggregate(pending, ["movie_id"], **aggregations))
    is_matched = all_not_null(_METRIC_TABLES)
    draft.upsert("waiting_figures", films, ["movie_id"], removed=is_matched)
    return BudgetFigures.of(
        *(films.where(is_matched).select(f"{name}.*") for name in _METRIC_TABLES)
    )


def _update_budget_tests(batch: DataFrame, draft: Transaction) -> None:
    moments = budget_moments(_join_new_figures(batch, draft).rows)
    if draft.has("budget_moments"):
        moments = replace(
            moments, table=moments.table.unionByName(draft.read("budget_moments"))
        ).pooled(moments.by)
    moments = replace(moments, table=draft.write("budget_moments", moments.table))
    draft.write("budget_tests", budget_tests(moments))


def stream_budget_tests(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update ``budget_tests`` from separate performance and distribution streams.

    Unmatched rows are buffered indefinitely. A stream-stream join would have to retain every row
    to allow that, whereas this job evicts a film from state once it has been aggregated.
    """
    job = StreamJob(spark, "budget_tests", source, output, pace)
    job.prepare(_METRIC_TABLES, created={"budget_tests": _BUDGET_TEST_SCHEMA})
    transforms = {
        name: partial(project, movie_id="movie_id", **{name: "struct(*)"})
        for name in _METRIC_TABLES
    }
    return job.follow(transforms, _update_budget_tests).read("budget_tests")


def _log_changed_reviews(batch: DataFrame, draft: Transaction) -> DataFrame:
    """Log and return reviews that are new or whose score decreased, along with the previous score."""
    incoming, months = materialize_with_months(batch, "datep")
    history = prefilter_by_keys(
        _MONTHLY_LAYOUT.read_months(draft, "review_scores", months, _REVIEW_SCHEMA),
        incoming,
        _REVIEW_KEY,
    )
    reviews = aggregate(
        derive(incoming, is_old="false").union(
            project(history, *incoming.columns, is_old="true")
        ),
        _REVIEW_KEY,
        idvscore="min(idvscore)",
        replaced_score="min(idvscore) FILTER (WHERE is_old)",
        is_first="NOT bool_or(is_old)",
    )
    changed = materialize(reviews.where("is_first OR NOT idvscore <=> replaced_score"))
    return _MONTHLY_LAYOUT.write(draft, "review_scores", changed, append=True)


def _update_weekly_reviews(batch: DataFrame, draft: Transaction) -> None:
    deltas = project(
        _log_changed_reviews(batch, draft),
        "url",
        week_start="date_sub(datep, weekday(datep))",
        reviews="bigint(is_first)",
        scored="bigint(idvscore IS NOT NULL AND replaced_score IS NULL)",
        score_sum="nvl(idvscore, 0L) - nvl(replaced_score, 0L)",
    )
    weekly_totals = compute_updated_totals(
        draft.read("weekly_reviews").drop("mean_score"), deltas, _WEEK_KEY
    )
    draft.upsert(
        "weekly_reviews",
        derive(weekly_totals, mean_score="try_divide(score_sum, scored)"),
        _WEEK_KEY,
    )


def _parse_valid_reviews(staged: DataFrame) -> DataFrame:
    return USER_REVIEW_LOAD.typed(staged).drop("staged").dropna(subset=_REVIEW_KEY)


def stream_weekly_review_volume(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally aggregate user reviews by URL and calendar week into ``weekly_reviews``.

    Reviews are deduplicated by keeping the lowest score, so a late duplicate may update an earlier week.
    """
    job = StreamJob(spark, "weekly_review_volume", source, output, pace)
    job.prepare(
        [USER_FEED.table],
        created={"review_scores": _REVIEW_SCHEMA, "weekly_reviews": _WEEKLY_SCHEMA},
    )
    return (
        job.follow({USER_FEED.table: _parse_valid_reviews}, _update_weekly_reviews)
        .read("weekly_reviews")
        .drop("score_sum")
    )
