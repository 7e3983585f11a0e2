"""Data profiling for a delivery: completeness, value counts and most frequent keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, union_labelled
from boxreel.functions.numbers import to_decimal
from boxreel.operators.profiling import column_profile, text_summary
from boxreel.operators.sketches import estimate_distinct_counts, find_frequent_values
from boxreel.schemas import (
    EXPERT_REVIEWS,
    FEEDS,
    STAGING_NAMES,
    USER_FEED,
    USER_REVIEWS,
    WIDE_REVIEWS,
)
from boxreel.sources.store import Store


def profile_columns(spark: SparkSession, staging: str) -> DataFrame:
    """Return the data type and non-null, null and non-finite counts for each staging and wide review column."""
    tables = Store(spark, staging).read_by_name([*STAGING_NAMES, WIDE_REVIEWS])
    return union_labelled(
        "table_name", {name: column_profile(df) for name, df in tables.items()}
    )


def describe_categorical(spark: SparkSession, staging: str) -> DataFrame:
    """Return the count, exact distinct count and most frequent value for each staging column."""
    tables = Store(spark, staging).read_by_name(STAGING_NAMES)
    return union_labelled(
        "table_name",
        {feed.table: text_summary(tables[feed.table], feed.columns) for feed in FEEDS},
    )


def score_value_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count reviews by score rounded to two decimals, including a row for missing scores."""
    tables = Store(spark, warehouse).read_by_name(
        [WIDE_REVIEWS, EXPERT_REVIEWS.name, USER_REVIEWS.name]
    )
    scores = {
        name: df.selectExpr("double(idvscore) AS given") for name, df in tables.items()
    }
    counts = aggregate(
        union_labelled("table_name", scores), ["table_name", "given"], n="count(*)"
    )
    rounded = counts.withColumn("idvscore", to_decimal(F.col("given"), 14))
    return aggregate(rounded, ["table_name", "idvscore"], n="sum(n)")


def approx_distinct_reviewers(spark: SparkSession, staging: str) -> DataFrame:
    """Estimate the number of distinct reviewers per URL in the staged user reviews."""
    reviews = Store(spark, staging).read(USER_FEED.table).where("url IS NOT NULL")
    return estimate_distinct_counts(reviews, "reviewer", by=["url"]).toDF(
        "url", "row_count", "reviewers"
    )


def approx_frequent_values(
    spark: SparkSession, staging: str, top: int = 20, error: float = 0.0005
) -> DataFrame:
    """Find the most reviewed URLs and most active users. Counts are accurate to ``error`` times the row count."""
    return find_frequent_values(
        Store(spark, staging).read(USER_FEED.table), ["url", "reviewer"], top, error
    )
