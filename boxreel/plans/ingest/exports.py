"""Export staging tables to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.csv import NULL_TOKEN
from boxreel.functions.dates import day_first
from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import literal, struct_of
from boxreel.operators.joins import join_skewed
from boxreel.operators.ordering import with_running_totals
from boxreel.schemas import LISTING_FEED, SALES_FEED, WITH_HEADER
from boxreel.sources.delimited import read_records, write_csv
from boxreel.sources.files import Landing
from boxreel.sources.store import Store

_SORT_COLUMNS = ["title", "reldate"]


def csv_export_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = LISTING_FEED.table,
) -> DataFrame:
    """Export a table to the file folder ``<table>_csv`` and read it back as string columns.

    Only the literal string ``NULL`` does not round-trip, because it is the null token.
    """
    df = Store(spark, source).read(table)
    with Store(spark, output).new_version() as draft:
        folder = draft.new_file_folder(f"{table}_csv")
        write_csv(df, folder)
    files = Landing(spark, folder, ".csv", feed="").inventory().of()
    column_exprs = {
        name: f"nullif(fields[{i}], {literal(NULL_TOKEN)})"
        for i, name in enumerate(df.columns)
    }
    return project(read_records(files, WITH_HEADER), **column_exprs)


def sorted_sales_export(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Write the box-office reports to ``sorted_sales``, sorted by title and date, and return each row's rank.

    Reading the table's files in name order preserves the global sort. Tied rows have the same ``position``.
    """
    sales = (
        Store(spark, staging)
        .read(SALES_FEED.table)
        .withColumn("reldate", day_first("date_normalized"))
    )
    sort_order = [F.asc_nulls_last(column) for column in _SORT_COLUMNS]
    # Add the source partition ID as a tiebreaker so a skewed sort key can span several files.
    sorted_df = (
        derive(sales, origin="spark_partition_id()")
        .orderBy(*sort_order, "origin")
        .drop("origin")
    )
    published_df = (
        Store(spark, output).publish({"sorted_sales": sorted_df}).read("sorted_sales")
    )

    # A struct join key is null-safe, so rows with a null title or date still match.
    join_key = struct_of(_SORT_COLUMNS)
    key_counts = with_running_totals(
        aggregate(published_df, _SORT_COLUMNS, n="count(*)"), sort_order
    )
    positions = project(key_counts, key=join_key, position="before + 1")
    ranked_df = join_skewed(
        project(published_df, "worldwide_box_office", key=join_key), positions, ["key"]
    )
    return ranked_df.select("position", "key.*", "worldwide_box_office")
