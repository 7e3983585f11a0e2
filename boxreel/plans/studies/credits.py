"""Extract film credits and compute the box-office history of each actor, director, genre and studio."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.text import clean_cell
from boxreel.operators.joins import join_skewed
from boxreel.runtime import materialize
from boxreel.schemas import LISTING_FEED, MOVIE, PERFORMANCE
from boxreel.sources.store import Store

CREDIT_COLUMNS = ["movie_id", "role", "name"]

# Maps each role to its comma-separated listing column. Studio is excluded because its names may contain commas.
_ROLE_LIST_COLUMNS = {"actor": "castt", "director": "director", "genre": "genre"}
# Placeholder values that listings use for a missing name.
_NULL_TOKENS = ("", "NULL", "null", "N/A", "\\N")


def _names_by_role() -> Column:
    names = {
        role: F.split(clean_cell(column), ",")
        for role, column in _ROLE_LIST_COLUMNS.items()
    }
    names["studio"] = F.array(clean_cell("studio"))
    return F.map_from_arrays(F.lit(list(names)), F.array(*names.values()))


def extract_film_credits(listings: DataFrame, films: DataFrame) -> DataFrame:
    """Return distinct (movie_id, role, name) rows from the listings that match a film by url.

    Deduplication is case- and accent-sensitive.
    """
    roles_df = listings.select(
        "url", F.explode(_names_by_role()).alias("role", "names")
    )
    names_df = derive(
        derive(roles_df, name="explode(names)"),
        name="trim(regexp_replace(name, ' +', ' '))",
    )
    valid_df = materialize(
        names_df.where(~F.col("name").isin(*_NULL_TOKENS))
        .select("url", "role", "name")
        .distinct()
    )
    return join_skewed(valid_df, films.select("url", "movie_id"), ["url"]).select(
        CREDIT_COLUMNS
    )


def track_records(
    credits: DataFrame, films: DataFrame, performance: DataFrame
) -> DataFrame:
    """For each credit, return the count and mean revenue of earlier films with the same role and name.

    Films are pre-aggregated by release date. This bounds each window partition by the number of dates, even
    for a genre covering a third of all films, and excludes same-day releases from each other's history.
    """
    revenues = project(
        performance.where("worldwide_box_office > 0"),
        "movie_id",
        revenue="worldwide_box_office",
    )
    releases = films.select("movie_id", "reldate").join(revenues, "movie_id", "left")
    dated_df = materialize(join_skewed(credits, releases, ["movie_id"]))
    keys = ["role", "name", "reldate"]
    window_sql = "OVER (PARTITION BY role, name ORDER BY reldate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    history = project(
        aggregate(
            dated_df,
            keys,
            films="count(*)",
            reported="count(revenue)",
            revenue="sum(revenue)",
        ),
        *keys,
        earlier_films=f"nvl(sum(films) {window_sql}, 0)",
        earlier_reported=f"nvl(sum(reported) {window_sql}, 0)",
        earlier_mean_worldwide=f"try_divide(double(sum(revenue) {window_sql}), sum(reported) {window_sql})",
    )
    return join_skewed(dated_df.drop("revenue"), history, keys).select(
        *CREDIT_COLUMNS, *history.columns[len(keys) :]
    )


def credit_track_records(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the prior box-office record of each film's actors, directors, genres and studio.

    Writes ``credits``, ``track_records`` and ``listings_without_film``. The warehouse defaults to ``staging``.
    """
    listings = Store(spark, staging).read(LISTING_FEED.table)
    target = Store(spark, output)
    films, performance = Store(spark, warehouse or staging).read_all(
        MOVIE.name, PERFORMANCE.name
    )
    unmatched_df = join_skewed(listings, films.select("url"), ["url"], "anti")
    with target.new_version() as draft:
        draft.write_all(
            {
                "credits": lambda: extract_film_credits(listings, films),
                "listings_without_film": unmatched_df,
            }
        )
        draft.write(
            "track_records", track_records(draft.read("credits"), films, performance)
        )
    return target.read("track_records")
