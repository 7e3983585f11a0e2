"""Entity resolution for films that exact matching leaves unmatched or duplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.dates import day_first
from boxreel.functions.frames import aggregate, project
from boxreel.functions.text import fold_title
from boxreel.operators.changes import deduplicate_by_key
from boxreel.operators.components import find_connected_components
from boxreel.operators.joins import join_skewed
from boxreel.operators.near_match import find_near_matches
from boxreel.plans.warehouse.films import LISTING_COLUMNS, TITLE_DATE_KEY, read_listings
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import LISTING_FEED, MOVIE, SALES_FEED
from boxreel.sources.store import Store


def _with_normalised_title(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("text", fold_title("title"))).where("text != ''")


def fuzzy_match_films(reports: DataFrame, films: DataFrame, max_days: int) -> DataFrame:
    """Match reports to all films within ``max_days`` whose normalised title is within edit distance 1.

    ``reports`` must be unique on (title, day).
    """
    films = project(films, "movie_id", "title", day="reldate")
    reports, films = run_in_parallel(
        films.sparkSession,
        [partial(_with_normalised_title, df) for df in (reports, films)],
    )
    pairs = materialize(find_near_matches(reports, films, max_days))
    targets = project(films, "movie_id", target_text="text", target_day="day")
    candidates = join_skewed(
        join_skewed(reports, pairs, ["text", "day"]),
        targets,
        ["target_text", "target_day"],
    )
    return candidates.selectExpr(
        "title AS sales_title",
        "day AS sales_date",
        "movie_id",
        "edits",
        "datediff(day, target_day) AS day_gap",
    )


def sales_near_matches(
    spark: SparkSession, staging: str, warehouse: str | None = None, max_days: int = 14
) -> DataFrame:
    """Find candidate films for box-office reports that have no exact match.

    Returns every film whose normalised title is within edit distance 1 and whose release date is
    within ``max_days`` of the report's. ``warehouse`` defaults to ``staging``.
    """
    films = Store(spark, warehouse or staging).read(MOVIE.name)
    reports = (
        Store(spark, staging)
        .read(SALES_FEED.table)
        .select("title", day_first("date_normalized").alias("day"))
    )
    report_keys = deduplicate_by_key(
        reports.dropna(), project(films, "title", day="reldate"), ["title", "day"]
    )
    return fuzzy_match_films(report_keys.where("NOT is_stored"), films, max_days)


def group_duplicate_films(
    spark: SparkSession, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Group URLs that are linked, directly or transitively, by a shared title and release date.

    Each group is identified by its lexicographically smallest URL. ``warehouse`` defaults to ``staging``.
    """
    staged = read_listings(Store(spark, staging).read(LISTING_FEED.table)).where(
        "reason IS NULL"
    )
    stored = project(
        Store(spark, warehouse or staging).read(MOVIE.name),
        *LISTING_COLUMNS,
        is_stored="true"
    )
    listings = materialize(
        stored.union(project(staged, *LISTING_COLUMNS, is_stored="false"))
    )

    # Link each URL to the smallest URL for its title and date, which connects them without generating all pairs.
    duplicate_keys = aggregate(
        listings, TITLE_DATE_KEY, first="min(url)", last="max(url)"
    ).where("first != last")
    edges = project(
        join_skewed(listings, duplicate_keys, TITLE_DATE_KEY), a="first", b="url"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "url")

    urls = aggregate(listings, ["url"], is_stored="bool_or(is_stored)").join(
        components, "url", "left"
    )
    members = materialize(
        project(urls, "url", "is_stored", group_url="coalesce(root, url)")
    )
    groups = aggregate(
        members,
        ["group_url"],
        group_size="count(*)",
        stored_films="count_if(is_stored)",
    )
    return join_skewed(members, groups, ["group_url"]).select(
        "url", "group_url", "group_size", "stored_films"
    )
