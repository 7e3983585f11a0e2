"""Load CSV exports into string-typed staging tables and clean the staged data.

``source`` is a landing folder of ``.csv`` files, or a folder that holds them packed in a table
named ``csv_exports``. Staged rows keep their ``file_name``, and malformed records go to
``<table>_quarantine``. Files with an unrecognised feed or file type are listed in ``skipped_files``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import (
    aggregate,
    derive,
    project,
    union_all,
    union_labelled,
)
from boxreel.functions.sql import array_of, literal
from boxreel.operators.cleaning import clean_table, normalise_table
from boxreel.runtime import run_in_parallel
from boxreel.schemas import FEED_NAMES, FEEDS, LISTING_FEED, SALES_FEED, Feed
from boxreel.sources.delimited import read_records
from boxreel.sources.files import FileBatch, Landing, resolve_input_files
from boxreel.sources.inventory import Files
from boxreel.sources.store import Transaction, Store

PACKED_EXPORTS = "csv_exports"
# Strings that represent null in delivered files.
NULL_TOKENS = ("NULL", "N/A", "\\N")


def open_csv_landing(
    spark: SparkSession, source: str, feeds: Sequence[Feed], **options: str | None
) -> Landing:
    return Landing.at(
        spark, source, ".csv", PACKED_EXPORTS, [feed.name for feed in feeds], **options
    ).required()


def stage_files(
    draft: Transaction, feed: Feed, files: Files, append: bool = False
) -> list[DataFrame]:
    """Load a feed's files into its staging and quarantine tables in one pass, and return the rows written to each."""
    quarantine_table = f"{feed.table}_quarantine"
    records = derive(
        read_records(files, feed.dialect),
        reason=f"""CASE WHEN fields IS NULL THEN 'unclosed_quote'
            WHEN array_size(fields) != {len(feed.columns)} THEN 'field_count' END""",
    )
    routed_df = project(
        records,
        "file_name",
        "reason",
        record="IF(reason IS NULL, NULL, record)",
        target=f"IF(reason IS NULL, {literal(feed.table)}, {literal(quarantine_table)})",
        **{
            column: f"IF(reason IS NULL, get(fields, {i}), NULL)"
            for i, column in enumerate(feed.columns)
        },
    )
    columns_by_table = {
        feed.table: [*feed.columns, "file_name"],
        quarantine_table: ["file_name", "record", "reason"],
    }
    return draft.write_routed(routed_df, "target", columns_by_table, append)


def stage_delivery(
    draft: Transaction, files: FileBatch, feeds: Sequence[Feed], append: bool = False
) -> list[DataFrame]:
    """Stage the given feeds, record files with no known feed as skipped, and return each feed's staged rows."""
    tasks = [
        partial(stage_files, draft, feed, files.of(feed.name), append) for feed in feeds
    ]
    write_skipped_files = partial(
        draft.write, "skipped_files", files.skipped(*FEED_NAMES), append
    )
    return [
        staged_df
        for staged_df, _ in run_in_parallel(draft.spark, [*tasks, write_skipped_files])[
            :-1
        ]
    ]


def get_delivered_feeds(files: FileBatch, feeds: Sequence[Feed]) -> list[Feed]:
    """Return the feeds that have at least one file in the batch."""
    delivered_names = (
        files.of(*(feed.name for feed in feeds))
        .rows.selectExpr("collect_set(feed)")
        .first()[0]
    )
    return [feed for feed in feeds if feed.name in delivered_names]


def stage_exports(
    draft: Transaction,
    source: str,
    feeds: Sequence[Feed] = FEEDS,
    feed: str | None = None,
) -> None:
    """Overwrite the feeds' staging tables with the records currently in ``source``."""
    stage_delivery(
        draft,
        open_csv_landing(draft.spark, source, feeds, feed=feed).inventory(),
        feeds,
    )


def _stage_and_list(
    source: str, staging: Store, feeds: Sequence[Feed], feed: str | None = None
) -> DataFrame:
    """Stage the feeds and return the union of their tables as (file_name, feed, fields)."""
    with staging.new_version() as draft:
        stage_exports(draft, source, feeds, feed)
    return union_all(
        project(
            staging.read(feed.table),
            "file_name",
            feed=literal(feed.name),
            fields=array_of(feed.columns),
        )
        for feed in feeds
    )


def stage_csv(
    spark: SparkSession,
    source: str,
    staging: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Stage the exports of all four feeds, overwriting the previously staged delivery.

    If ``feed`` is set, only its table is overwritten, from the file or folder ``source`` regardless of its name.
    """
    if feed not in (None, *FEED_NAMES):
        raise ValueError(
            f"There is no feed '{feed}'; the feeds are {', '.join(FEED_NAMES)}."
        )
    return _stage_and_list(
        source,
        Store(spark, staging),
        [feed_spec for feed_spec in FEEDS if feed in (None, feed_spec.name)],
        feed,
    )


def stage_csv_with_header(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Stage the film and critic-review exports, which have a header and escape quotes by doubling them."""
    return _stage_and_list(
        source, Store(spark, staging), [feed for feed in FEEDS if feed.dialect.header]
    )


def stage_csv_headerless(
    spark: SparkSession, source: str, staging: str | None = None
) -> DataFrame:
    """Stage the box-office and user-review exports, which have no header and escape with an apostrophe."""
    return _stage_and_list(
        source,
        Store(spark, staging),
        [feed for feed in FEEDS if not feed.dialect.header],
    )


def _append_feed(draft: Transaction, feed: Feed, files: FileBatch) -> DataFrame:
    """Append a feed's files to staging and return one (file_name, is_loaded) row per record."""
    loaded_df, malformed_df = stage_files(draft, feed, files.of(feed.name), append=True)
    return project(loaded_df, "file_name", is_loaded="true").union(
        project(malformed_df, "file_name", is_loaded="false")
    )


def append_csv_to_staging(
    spark: SparkSession,
    source: str,
    feed: str = "",
    staging: str | None = None,
    more: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a CSV file or folder to the staging table of ``feed``, then return all staged rows.

    ``more`` maps additional paths to feeds; packed files specify their own feed. Files are not filtered by
    name or size, and rows are not deduplicated. ``appended_files`` reports each file's loaded and malformed
    record counts, and flags files that are missing, empty or have no known feed. If ``staging`` is
    omitted, this is a dry run on a branch of the staging tables in ``source``.
    """
    files = resolve_input_files(
        spark, {source: feed, **(more or {})}, ".csv", PACKED_EXPORTS
    )
    target = (
        Store(spark, staging)
        if staging
        else Store(spark, source).branch(feed_spec.table for feed_spec in FEEDS)
    )
    with target.new_version() as draft:
        records = run_in_parallel(
            spark,
            [partial(_append_feed, draft, feed_spec, files) for feed_spec in FEEDS],
        )
        report = aggregate(
            union_all([files.listing(*FEED_NAMES), *records], allow_missing=True),
            ["file_name"],
            records="count_if(is_loaded)",
            malformed="count_if(NOT is_loaded)",
            problem="max(problem)",
        )
        draft.write("appended_files", report)
    tables = {
        feed_spec.table: project(
            target.read(feed_spec.table),
            "file_name",
            fields=array_of(feed_spec.columns),
        )
        for feed_spec in FEEDS
    }
    return union_labelled("table_name", tables)


def clean_text_cells(
    spark: SparkSession, staging: str, table: str = LISTING_FEED.table
) -> DataFrame:
    """Apply the workbook text-cleaning rules to every column of a staging table."""
    return clean_table(Store(spark, staging).read(table).drop("file_name"))


def tidy_staged_table(
    spark: SparkSession,
    staging: str,
    table: str = SALES_FEED.table,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Normalise a staging table's headers and text, convert null tokens to nulls, and drop empty rows and columns."""
    return normalise_table(
        Store(spark, staging).read(table).drop("file_name"), null_tokens
    )
