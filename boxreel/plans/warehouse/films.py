"""Upsert staged listings into the film table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.dates import day_first
from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import struct_of
from boxreel.operators.changes import get_next_id, upsert
from boxreel.operators.constraints import enforce
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.operators.ordering import with_row_numbers
from boxreel.runtime import run_in_parallel, materialize, write_and_measure
from boxreel.schemas import LAYOUTS, MOVIE
from boxreel.sources.rewrite import AffectedFiles, build_id_filter
from boxreel.sources.store import Transaction

LISTING_COLUMNS = ["url", "title", "reldate"]
TITLE_DATE_KEY = ["title", "reldate"]


class LoadValidationError(ValueError):
    """Raised when a strict load finds a key conflict or an unparseable value. Nothing is committed."""


def raise_on_invalid_rows(invalid_df: DataFrame, table_name: str) -> None:
    """Raise ``LoadValidationError`` if ``invalid_df`` is not empty."""
    if sample_row := invalid_df.first():
        raise LoadValidationError(
            f"A strict load of {table_name} cannot accept {sample_row.asDict()}"
        )


def read_listings(staged_df: DataFrame) -> DataFrame:
    """Parse listings into (url, title, reldate), with the raw ``staged`` row and a ``reason`` if it is invalid."""
    listings = staged_df.select(
        "url",
        "title",
        day_first("reldate").alias("reldate"),
        F.struct("*").alias("staged"),
    )
    return derive(
        listings,
        reason="""CASE
            WHEN nvl(url, '') = '' OR nvl(title, '') = '' OR nvl(trim(staged.reldate), '') = '' THEN 'missing_key'
            WHEN reldate IS NULL THEN 'bad_date' END""",
    )


def flag_key_conflicts(
    listings: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate listings, adding ``is_stored`` and a ``conflict`` reason for unique key violations.

    Each url must map to a single (title, reldate), and each (title, reldate) to a single url.
    """
    combined_df = project(listings, *LISTING_COLUMNS, is_stored="false")
    if existing_df is not None:
        combined_df = combined_df.union(
            project(
                prefilter_by_keys(existing_df, listings, TITLE_DATE_KEY),
                *LISTING_COLUMNS,
                is_stored="true",
            )
        )
    combined_df = materialize(
        aggregate(
            combined_df,
            LISTING_COLUMNS,
            is_listed="bool_or(NOT is_stored)",
            is_stored="bool_or(is_stored)",
        )
    )

    candidates = combined_df.where("is_listed")
    url_conflicts = aggregate(candidates, ["url"], url_taken="count(*) > 1").where(
        "url_taken"
    )
    title_date_conflicts = aggregate(
        combined_df, TITLE_DATE_KEY, name_taken="count(*) > 1"
    ).where("name_taken")
    flagged_df = join_skewed(candidates, url_conflicts, ["url"], "left")
    flagged_df = join_skewed(flagged_df, title_date_conflicts, TITLE_DATE_KEY, "left")
    conflict_expr = "CASE WHEN url_taken THEN 'url_conflict' WHEN name_taken THEN 'title_date_conflict' END"
    return materialize(
        project(flagged_df, *LISTING_COLUMNS, "is_stored", conflict=conflict_expr)
    )


def get_rejected_listings(listings: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return the invalid or conflicting staged rows, each with its rejection ``reason``."""
    # Joining on a struct is null-safe, so listings with a null title or date still match.
    join_key_expr = struct_of(LISTING_COLUMNS)
    conflicts = project(
        flagged_df.where("conflict IS NOT NULL"), "conflict", listing=join_key_expr
    )
    # Staged rows are wide and conflicts are rare, so prefilter by key before the join.
    candidates = prefilter_by_keys(
        project(listings.where("reason IS NULL"), "staged", listing=join_key_expr),
        conflicts,
        ["listing"],
    )
    conflicting_df = join_skewed(candidates, conflicts, ["listing"]).selectExpr(
        "staged.*", "conflict AS reason"
    )
    return (
        listings.where("reason IS NOT NULL")
        .select("staged.*", "reason")
        .union(conflicting_df)
    )


def assign_film_ids(
    listings: DataFrame, existing_df: DataFrame, first_id: int | None = None
) -> DataFrame:
    """Assign each listing its existing or a new ``movie_id``, and an upsert ``status``. Expects one row per url."""
    existing_ids = prefilter_by_keys(
        project(existing_df, "url", stored_id="movie_id"), listings, ["url"]
    )
    joined_df = listings.select(LISTING_COLUMNS).join(existing_ids, "url", "left")
    return with_row_numbers(
        joined_df, "new_id", first_id or get_next_id(existing_df, "movie_id")
    ).selectExpr(
        "coalesce(stored_id, new_id) AS movie_id",
        *LISTING_COLUMNS,
        "IF(stored_id IS NULL, 'inserted', 'updated') AS status",
    )


@dataclass(frozen=True)
class FilmLoadResult:
    """The film table after a load, and the rows that the load inserted or updated."""

    films: DataFrame
    changes: DataFrame


def _merge_films(draft: Transaction, changes: DataFrame) -> None:
    """Upsert the changes, rewriting only the files that contain an updated film."""
    affected_files = AffectedFiles(
        draft,
        MOVIE.name,
        build_id_filter(changes.where("status = 'updated'"), "movie_id"),
    )
    affected_files.replace(
        upsert(
            MOVIE.conform(affected_files.rows), MOVIE.conform(changes), ["movie_id"]
        ),
        LAYOUTS[MOVIE.name],
    )


def load_films(
    draft: Transaction, staged_df: DataFrame, strict: bool = False
) -> FilmLoadResult:
    """Upsert listings by url, writing the film table, ``movie_changes`` and ``movie_quarantine``."""
    if not draft.has(MOVIE.name):
        draft.create_empty(MOVIE.name, MOVIE.ddl)
    listings = read_listings(staged_df)
    existing_df = MOVIE.conform(draft.read(MOVIE.name))
    flagged_df = flag_key_conflicts(listings.where("reason IS NULL"), existing_df)
    rejected_df = get_rejected_listings(listings, flagged_df)
    if strict:
        raise_on_invalid_rows(
            rejected_df.where("reason != 'missing_key'").select(
                *LISTING_COLUMNS, "reason"
            ),
            MOVIE.name,
        )

    first_id = draft.facts(MOVIE.name).get("next_id") or get_next_id(
        existing_df, "movie_id"
    )
    changes = assign_film_ids(
        flagged_df.where("conflict IS NULL AND NOT is_stored"), existing_df, first_id
    )
    (written_changes, metrics), *_ = run_in_parallel(
        draft.spark,
        [
            lambda: write_and_measure(
                partial(draft.write, "movie_changes"),
                changes,
                last_id="nvl(max(movie_id), 0)",
            ),
            lambda: _merge_films(draft, changes),
            lambda: draft.write("movie_quarantine", rejected_df),
            lambda: enforce(
                MOVIE, changes, others=existing_df.join(changes, "movie_id", "anti")
            ),
        ],
    )
    draft.facts(MOVIE.name)["next_id"] = max(first_id, metrics["last_id"] + 1)
    return FilmLoadResult(draft.read(MOVIE.name), written_changes)
