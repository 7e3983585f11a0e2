"""Report how the loads parse each distinct raw value. Values are aggregated first, so each is parsed once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.dates import day_first, month_name, strict_dmy, tolerant_dmy
from boxreel.functions.frames import aggregate, project, union_all
from boxreel.functions.numbers import has_figure, integer, money, number, whole_count
from boxreel.schemas import (
    CRITIC_FEED,
    LISTING_FEED,
    MONEY,
    SALES_FEED,
    USER_FEED,
    WIDE_REVIEWS,
)
from boxreel.sources.store import Store

DATE_COLUMNS = {
    LISTING_FEED.table: "reldate",
    SALES_FEED.table: "date_normalized",
    USER_FEED.table: "datep",
    WIDE_REVIEWS: "datep",
}
FIGURE_COLUMNS = [
    "international_box_office",
    "domestic_box_office",
    "worldwide_box_office",
    "production_budget",
    "opening_weekend",
    "theatre_count",
    "avg_run_per_theatre",
]


def _count_raw_values(texts: DataFrame) -> DataFrame:
    return aggregate(texts.where("raw_text IS NOT NULL"), texts.columns, n="count(*)")


def parse_dates(spark: SparkSession, staging: str) -> DataFrame:
    """Compare the results of the four date parsers on each distinct date string in a delivery."""
    tables = Store(spark, staging).read_by_name(DATE_COLUMNS)
    raw_values = union_all(
        project(tables[name], raw_text=column) for name, column in DATE_COLUMNS.items()
    )
    parsers = {
        "strict_dmy": strict_dmy,
        "month_name": month_name,
        "tolerant": tolerant_dmy,
        "day_first": day_first,
    }
    return _count_raw_values(raw_values).withColumns(
        {name: parse("raw_text") for name, parse in parsers.items()}
    )


def parse_sales_figures(spark: SparkSession, staging: str) -> DataFrame:
    """Parse each distinct raw box-office value into an amount with a status of ok, missing or bad."""
    raw_values = (
        Store(spark, staging)
        .read(SALES_FEED.table)
        .unpivot([], FIGURE_COLUMNS, "column_name", "raw_text")
    )
    is_count = F.col("column_name") == "theatre_count"
    amount = F.when(is_count, whole_count("raw_text").cast(MONEY)).otherwise(
        money("raw_text")
    )
    status = (
        F.when(F.isnotnull("amount"), "ok")
        .when(has_figure("raw_text"), "bad")
        .otherwise("missing")
    )
    return (
        _count_raw_values(raw_values)
        .withColumn("amount", amount)
        .withColumn("status", status)
    )


def parse_scores(spark: SparkSession, staging: str) -> DataFrame:
    """Parse each distinct raw score strictly as an integer and leniently as a number, to show what each rejects."""
    users, critics, listings = Store(spark, staging).read_all(
        USER_FEED.table, CRITIC_FEED.table, LISTING_FEED.table
    )
    raw_scores = [
        project(users, source="'user'", raw_text="idvscore"),
        project(critics, source="'critic'", raw_text="idvscore"),
        listings.unpivot([], ["metascore", "userscore"], "source", "raw_text"),
    ]
    return _count_raw_values(union_all(raw_scores)).withColumns(
        {"as_integer": integer("raw_text"), "as_number": number("raw_text")}
    )
