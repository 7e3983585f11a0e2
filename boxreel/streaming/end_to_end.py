"""Stream incoming review files through staging and the warehouse to update each film's window scores."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, union_all
from boxreel.operators.changes import compute_updated_totals
from boxreel.plans.ingest.staging import (
    open_csv_landing,
    get_delivered_feeds,
    stage_delivery,
)
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.plans.warehouse.children import (
    EXPERT_REVIEW_LOAD,
    USER_REVIEW_LOAD,
    FieldParser,
)
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import MOVIE
from boxreel.sources.files import FileBatch
from boxreel.sources.store import Transaction, Store
from boxreel.streaming.job import StreamJob
from boxreel.streaming.pace import Pace

SCORE_TABLE = "film_scores"
# Same as the standard loads, except that deduplication keeps the row from the earliest file, regardless of score.
_LOADS = {
    side: replace(load, values={"file_name": FieldParser("file_name"), **load.values})
    for side, load in (
        (CRITIC_WINDOW, EXPERT_REVIEW_LOAD),
        (USER_WINDOW, USER_REVIEW_LOAD),
    )
}
_FEEDS = [load.feed for load in _LOADS.values()]
_NEW_REVIEW_TABLES = {side: f"new_{side.table}" for side in _LOADS}


def _with_means(totals: DataFrame) -> DataFrame:
    return USER_WINDOW.with_mean(CRITIC_WINDOW.with_mean(totals))


def _compute_stored_scores(output: Store, films: DataFrame) -> DataFrame:
    feed_totals = [
        derive(
            side.totals(output.read(side.table), films),
            **{_NEW_REVIEW_TABLES[side]: "0L"},
        )
        for side in _LOADS
    ]
    totals = union_all(feed_totals, allow_missing=True)
    return _with_means(
        aggregate(
            totals,
            ["movie_id"],
            **{name: f"sum({name})" for name in totals.columns[1:]},
        )
    )


def _load_review_feed(
    side: ScoreWindow, staged: DataFrame, films: DataFrame, draft: Transaction
) -> DataFrame:
    """Load one feed's staged rows and return the increments to each film's totals."""
    inserted_df = _LOADS[side].load(draft, staged, films, keep_reports=True)
    counts_df = aggregate(
        inserted_df, ["movie_id"], **{_NEW_REVIEW_TABLES[side]: "count(*)"}
    )
    return counts_df.unionByName(
        side.totals(inserted_df, films), allowMissingColumns=True
    )


def _process_batch(films: DataFrame, batch: FileBatch, draft: Transaction) -> None:
    feeds = get_delivered_feeds(batch, _FEEDS)
    window_by_feed = dict(zip(_FEEDS, _LOADS))
    staged = stage_delivery(draft, batch, feeds, append=True)
    tasks = [
        partial(_load_review_feed, window_by_feed[feed], df, films, draft)
        for feed, df in zip(feeds, staged)
    ]
    if tasks:
        increments_df = materialize(
            union_all(run_in_parallel(draft.spark, tasks), allow_missing=True)
        )
        totals = compute_updated_totals(
            draft.read(SCORE_TABLE).drop(CRITIC_WINDOW.mean, USER_WINDOW.mean),
            increments_df,
            ["movie_id"],
        )
        draft.upsert(SCORE_TABLE, _with_means(totals), ["movie_id"])


def stream_csv_to_scores(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stage and load review CSV files as they arrive, incrementally updating each film's window scores.

    ``output`` holds both staging tables, copies of the review tables from ``warehouse`` (default:
    ``source``) with the new reviews appended, and ``film_scores``. Each micro-batch commits them atomically.
    Files that arrive together are processed in name order, keeping the first occurrence of each review.
    """
    job = StreamJob(spark, "csv_to_scores", warehouse or source, output, pace)
    staging_schemas = {feed.table: f"{feed.ddl}, file_name string" for feed in _FEEDS}
    job.prepare(copied=[side.table for side in _LOADS], created=staging_schemas)
    films = job.source.read(MOVIE.name)
    if not job.output.has(SCORE_TABLE):
        job.output.publish({SCORE_TABLE: _compute_stored_scores(job.output, films)})
    landing = open_csv_landing(
        spark, source, _FEEDS, restore_to=f"{job.state_folder}/files"
    )
    scores_df = job.take_files(landing, partial(_process_batch, films)).read(
        SCORE_TABLE
    )
    all_scores_df = (
        films.select("movie_id")
        .join(scores_df, "movie_id", "left")
        .fillna(0, list(_NEW_REVIEW_TABLES.values()))
    )
    return all_scores_df.select(
        "movie_id",
        *_NEW_REVIEW_TABLES.values(),
        CRITIC_WINDOW.count,
        CRITIC_WINDOW.mean,
        USER_WINDOW.count,
        USER_WINDOW.mean,
    )
