"""Streaming jobs that stage files and load films and reviews incrementally.

Rows may arrive arbitrarily late, so state is stored in tables rather than in watermarked streaming state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import (
    aggregate,
    derive,
    project,
    union_all,
    union_labelled,
)
from boxreel.functions.sql import literal
from boxreel.operators.changes import get_next_id, deduplicate_by_key, upsert
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.plans.ingest.staging import (
    open_csv_landing,
    get_delivered_feeds,
    stage_delivery,
)
from boxreel.plans.warehouse.children import EXPERT_REVIEW_LOAD, USER_REVIEW_LOAD
from boxreel.plans.warehouse.films import (
    LISTING_COLUMNS,
    TITLE_DATE_KEY,
    read_listings,
    assign_film_ids,
)
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import (
    CRITIC_FEED,
    FEEDS,
    LISTING_FEED,
    MOVIE,
    USER_FEED,
    USER_REVIEWS,
    Feed,
)
from boxreel.sources.files import FileBatch
from boxreel.sources.store import Transaction
from boxreel.streaming.job import StreamJob
from boxreel.streaming.pace import Pace

_FILM_REPORT_SCHEMAS = {
    "movie_versions": "url string, title string, reldate date",
    "movie_changes": f"{MOVIE.ddl}, status string",
}
_CRITIC_KEY = ["url", "reviewer_normalized", "review_date"]
_CRITIC_SCHEMA = "url string, reviewer_normalized string, review_date date, idvscore int, reviewer string"
_FIRST_REVIEW_ID = "first streamed review id"


def _stage_batch(batch: FileBatch, draft: Transaction) -> None:
    stage_delivery(draft, batch, get_delivered_feeds(batch, FEEDS), append=True)


def _compute_file_totals(staged: DataFrame, feed: Feed) -> DataFrame:
    return aggregate(
        staged,
        ["file_name"],
        feed=literal(feed.name),
        records="count(*)",
        null_fields=" + ".join(
            f"count_if({column} IS NULL)" for column in feed.columns
        ),
        characters=f"sum(length(concat_ws('', {', '.join(feed.columns)})))",
    )


def stream_stage_csv(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each CSV export to its staging table exactly once and return the staged totals per file.

    Accepts the same files as ``stage_csv`` and likewise records the rest in ``skipped_files``.
    """
    job = StreamJob(spark, "stage_csv", source, output, pace)
    job.prepare(created={feed.table: f"{feed.ddl}, file_name string" for feed in FEEDS})
    staging = job.take_files(
        open_csv_landing(spark, source, FEEDS, restore_to=f"{job.state_folder}/files"),
        _stage_batch,
    )
    return union_all(
        _compute_file_totals(staging.read(feed.table), feed) for feed in FEEDS
    )


def _find_conflicting_films(
    films: DataFrame, changes: DataFrame, draft: Transaction
) -> DataFrame:
    """Return films sharing a title and date. After the first batch, only changed or already conflicting keys need checking."""
    if draft.has("movie_clashes"):
        candidate_keys = changes.select(TITLE_DATE_KEY).union(
            draft.read("movie_clashes").select(TITLE_DATE_KEY)
        )
        films = prefilter_by_keys(films, candidate_keys, TITLE_DATE_KEY)
    duplicate_keys = aggregate(films, TITLE_DATE_KEY, films="count(*)").where(
        "films > 1"
    )
    return join_skewed(films, duplicate_keys, TITLE_DATE_KEY).select(
        *MOVIE.columns, "films"
    )


def _filter_new_listings(listings: DataFrame, table: DataFrame) -> DataFrame:
    return listings.select(LISTING_COLUMNS).join(
        prefilter_by_keys(table, listings, ["url"]), LISTING_COLUMNS, "anti"
    )


def _merge_latest(incoming: DataFrame, draft: Transaction) -> None:
    existing = draft.read(MOVIE.name)
    latest = aggregate(
        incoming, ["url"], version="max_by(struct(title, reldate), arrival)"
    ).select("url", "version.*")
    changes = assign_film_ids(_filter_new_listings(latest, existing), existing)
    films = upsert(existing, MOVIE.conform(changes), ["movie_id"])
    run_in_parallel(
        draft.spark,
        [
            lambda: draft.upsert(MOVIE.name, changes, ["movie_id"]),
            lambda: draft.write("movie_changes", changes, append=True),
            lambda: draft.write(
                "movie_clashes", _find_conflicting_films(films, changes, draft)
            ),
        ],
    )


def _upsert_listings(batch: DataFrame, draft: Transaction) -> None:
    listings = read_listings(batch)
    incoming = materialize(
        aggregate(
            listings.where("reason IS NULL"),
            LISTING_COLUMNS,
            arrival="max(staged.arrival)",
        )
    )
    audit_tables = {
        "movie_versions": _filter_new_listings(incoming, draft.read("movie_versions")),
        "movie_quarantine": listings.where("reason IS NOT NULL")
        .select("staged.*", "reason")
        .drop("arrival"),
    }
    run_in_parallel(
        draft.spark,
        [
            lambda: _merge_latest(incoming, draft),
            lambda: draft.write_all(audit_tables, append=True),
        ],
    )


def stream_upsert_movie(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert a stream of listings into the film table, keeping the latest listing per URL.

    Films that end up with the same title and date are reported in ``movie_clashes``, not rejected.
    """
    job = StreamJob(spark, "upsert_movie", source, output, pace)
    job.prepare([LISTING_FEED.table], copied=[MOVIE.name], created=_FILM_REPORT_SCHEMAS)
    arrival_order = "struct(_metadata.file_modification_time, _metadata.file_name, _metadata.row_index)"
    tables = job.follow(
        {LISTING_FEED.table: partial(derive, arrival=arrival_order)}, _upsert_listings
    )

    version_counts = aggregate(
        tables.read("movie_versions"), ["url"], versions="count(*)"
    )
    inserted = project(
        tables.read("movie_changes").where("status = 'inserted'"), "url", is_new="true"
    )
    films = (
        tables.read(MOVIE.name)
        .join(version_counts, "url", "left")
        .join(inserted, "url", "left")
    )
    return project(
        films, *MOVIE.columns, versions="nvl(versions, 0)", is_new="nvl(is_new, false)"
    )


def stream_load_user_reviews(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load reviews deduplicated by film, user and date, keeping the earliest batch's row. Return the inserted reviews."""
    job = StreamJob(spark, "load_user_reviews", source, output, pace)
    job.prepare([USER_FEED.table], copied=[USER_REVIEWS.name])
    films = job.source.read(MOVIE.name)
    first_id = job.output.notes.get(_FIRST_REVIEW_ID) or get_next_id(
        job.output.read(USER_REVIEWS.name), "review_id"
    )

    def load_batch(batch: DataFrame, draft: Transaction) -> None:
        USER_REVIEW_LOAD.load(draft, batch, films, keep_reports=True)
        draft.notes[_FIRST_REVIEW_ID] = first_id

    reviews = job.follow({USER_FEED.table: lambda staged: staged}, load_batch).read(
        USER_REVIEWS.name
    )
    return reviews.where(f"review_id >= {first_id}").drop("review_id")


def _release_matched_reviews(
    stored_urls: DataFrame, batch: DataFrame, draft: Transaction
) -> None:
    batch = materialize(batch)
    # A previously buffered review can only be released by a listing in this batch.
    known_urls = prefilter_by_keys(
        stored_urls.union(draft.read("listed_films")), batch, ["url"]
    )
    new_urls = (
        batch.where("is_listing")
        .select("url")
        .distinct()
        .join(known_urls, "url", "anti")
    )
    known_urls = known_urls.union(draft.write("listed_films", new_urls, append=True))

    incoming = batch.where("NOT is_listing").drop("is_listing")
    # The prefilter may let other buffered reviews through. They still have no matching film, so they stay buffered.
    pending = incoming.unionByName(
        prefilter_by_keys(draft.read("waiting_reviews"), batch, ["url"])
    )
    released = prefilter_by_keys(draft.read("released_reviews"), incoming, _CRITIC_KEY)
    unreleased = deduplicate_by_key(
        pending, released, _CRITIC_KEY, list(EXPERT_REVIEW_LOAD.values)
    ).where("NOT is_stored")
    joined = materialize(
        join_skewed(
            unreleased.select(pending.columns),
            derive(known_urls, has_film="true"),
            ["url"],
            "left",
        )
    )
    run_in_parallel(
        draft.spark,
        [
            lambda: draft.write(
                "released_reviews",
                joined.where("has_film").drop("has_film"),
                append=True,
            ),
            lambda: draft.upsert(
                "waiting_reviews", joined, _CRITIC_KEY, removed="has_film"
            ),
        ],
    )


def _to_listing_events(staged: DataFrame) -> DataFrame:
    return project(
        read_listings(staged).where("reason IS NULL"), "url", is_listing="true"
    )


def _to_review_events(staged: DataFrame) -> DataFrame:
    return derive(
        EXPERT_REVIEW_LOAD.typed(staged).dropna(subset=_CRITIC_KEY).drop("staged"),
        is_listing="false",
    )


def stream_reviews_await_film(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Buffer critic reviews in ``waiting_reviews`` until their film is listed, then move them to ``released_reviews``.

    Returns each reviewed URL with a status showing whether its film was already stored, arrived later or is still missing.
    """
    job = StreamJob(spark, "reviews_await_film", source, output, pace)
    state_schemas = {
        "listed_films": "url string",
        "waiting_reviews": _CRITIC_SCHEMA,
        "released_reviews": _CRITIC_SCHEMA,
    }
    transforms = {
        CRITIC_FEED.table: _to_review_events,
        LISTING_FEED.table: _to_listing_events,
    }
    job.prepare(list(transforms), created=state_schemas)
    stored_urls = materialize(job.source.read(MOVIE.name).select("url").distinct())
    tables = job.follow(transforms, partial(_release_matched_reviews, stored_urls))

    reviews = union_labelled(
        "status",
        {
            status: tables.read(f"{status}_reviews")
            for status in ("released", "waiting")
        },
    )
    aggregations = {
        "reviews": "count(*)",
        "first_date": "min(review_date)",
        "last_date": "max(review_date)",
    }
    url_summary = aggregate(reviews, ["url", "status"], **aggregations).join(
        derive(stored_urls, is_stored="true"), "url", "left"
    )
    return derive(url_summary, status="IF(is_stored, 'stored', status)").drop(
        "is_stored"
    )
