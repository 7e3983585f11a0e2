"""The film data model: staged feeds, warehouse tables and their keys."""

from dataclasses import dataclass

from boxreel.functions.csv import Dialect
from boxreel.operators.constraints import Table
from boxreel.sources.layout import Layout

MONEY = "decimal(14,2)"


@dataclass(frozen=True)
class Feed:
    """A source file format and its all-string staging table, with columns mapped by position."""

    name: str
    dialect: Dialect
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_raw"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)


WITH_HEADER = Dialect(header=True, escape='"')
HEADERLESS = Dialect(header=False, escape="'")

LISTING_FEED = Feed(
    "metaclean",
    WITH_HEADER,
    (
        "url",
        "title",
        "studio",
        "rating",
        "runtime",
        "castt",
        "director",
        "genre",
        "summary",
        "awards",
        "metascore",
        "userscore",
        "reldate",
    ),
)
SALES_FEED = Feed(
    "sales",
    HEADERLESS,
    (
        "year1",
        "release_date",
        "title",
        "genre",
        "international_box_office",
        "domestic_box_office",
        "worldwide_box_office",
        "production_budget",
        "opening_weekend",
        "theatre_count",
        "avg_run_per_theatre",
        "runtime",
        "keywords",
        "creative_type",
        "url",
        "date_normalized",
    ),
)
USER_FEED = Feed("userreviews", HEADERLESS, ("url", "idvscore", "reviewer", "datep"))
CRITIC_FEED = Feed(
    "expertreviews",
    WITH_HEADER,
    ("url", "reviewer", "datep", "idvscore", "reviewer_normalized", "date_normalized"),
)
FEEDS = (LISTING_FEED, SALES_FEED, USER_FEED, CRITIC_FEED)
FEED_NAMES = tuple(feed.name for feed in FEEDS)
STAGING_NAMES = tuple(feed.table for feed in FEEDS)

MOVIE = Table(
    "movie",
    {"movie_id": "bigint", "url": "string", "title": "string", "reldate": "date"},
    primary_key=("movie_id",),
    unique=(("url",), ("title", "reldate")),
    not_null=("url", "title", "reldate"),
)
PERFORMANCE = Table(
    "performance",
    {
        "movie_id": "bigint",
        "production_budget": MONEY,
        "worldwide_box_office": MONEY,
        "opening_weekend_revenue": MONEY,
    },
    primary_key=("movie_id",),
    foreign_key=("movie_id",),
)
DISTRIBUTION = Table(
    "distribution",
    {
        "movie_id": "bigint",
        "opening_weekend_revenue": MONEY,
        "theatre_count": "int",
        "avg_run_per_theatre": MONEY,
    },
    primary_key=("movie_id",),
    foreign_key=("movie_id",),
)
USER_REVIEWS = Table(
    "user_reviews",
    {
        "review_id": "bigint",
        "movie_id": "bigint",
        "reviewer": "string",
        "datep": "date",
        "idvscore": "int",
    },
    primary_key=("review_id",),
    unique=(("movie_id", "reviewer", "datep"),),
    not_null=("movie_id", "reviewer", "datep"),
    foreign_key=("movie_id",),
)
EXPERT_REVIEWS = Table(
    "expert_reviews",
    {
        "expert_review_id": "bigint",
        "movie_id": "bigint",
        "reviewer": "string",
        "reviewer_normalized": "string",
        "review_date": "date",
        "idvscore": "int",
    },
    primary_key=("expert_review_id",),
    unique=(("movie_id", "reviewer_normalized", "review_date"),),
    not_null=("movie_id", "reviewer_normalized", "review_date"),
    foreign_key=("movie_id",),
)
CHILD_TABLES = (PERFORMANCE, DISTRIBUTION, USER_REVIEWS, EXPERT_REVIEWS)
WAREHOUSE_TABLES = (MOVIE, *CHILD_TABLES)
WAREHOUSE_NAMES = tuple(table.name for table in WAREHOUSE_TABLES)
# Review keys include the date, so loads can prune to the delivered months. The review id splits a skewed film's key range.
LAYOUTS = {
    **dict.fromkeys(
        [MOVIE.name, PERFORMANCE.name, DISTRIBUTION.name], Layout(("movie_id",))
    ),
    USER_REVIEWS.name: Layout(("movie_id", "review_id"), day="datep"),
    EXPERT_REVIEWS.name: Layout(("movie_id", "expert_review_id"), day="review_date"),
}

# The wide critic export has these base columns, followed by one float column per word feature.
WIDE_REVIEWS = "expert_reviews_full"
WIDE_REVIEW_BASE_COLUMNS = ("url", "idvscore", "reviewer", "datep", "rev")
