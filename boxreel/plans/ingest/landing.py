"""Ingest a landing folder recursively and track each file's status in an inventory table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.functions.sql import literal
from boxreel.operators.cleaning import clean_sheets, get_sheet_layouts
from boxreel.operators.joins import join_skewed
from boxreel.plans.ingest.staging import stage_files
from boxreel.plans.ingest.workbooks import export_sheets
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import FEED_NAMES, FEEDS, Feed
from boxreel.sources.files import Landing
from boxreel.sources.inventory import Files
from boxreel.sources.store import Transaction, Store
from boxreel.sources.workbooks import read_sheet_rows

INVENTORY_TABLE = "landing_inventory"
WORKBOOK_FOLDER = "workbooks"

_INVENTORY_COLUMNS = "path string, size_bytes bigint, digest string, status string, records bigint, error string"


def _stage_files(draft: Transaction, files: Files, feed: Feed) -> DataFrame:
    staged_df, _ = stage_files(
        draft, feed, files.where(f"top = {literal(feed.name)}"), append=True
    )
    return project(staged_df, "file_name", is_record="true")


def _clean(draft: Transaction, files: Files) -> DataFrame:
    workbooks = files.where(f"top = {literal(WORKBOOK_FOLDER)}")
    sheet_rows = materialize(read_sheet_rows(workbooks))
    empty_files = project(
        workbooks.rows.where("length = 0"), "file_name", error="'empty'"
    )
    results = project(
        sheet_rows, "file_name", "error", is_record="row_no > 1"
    ).unionByName(empty_files, True)
    readable_files = workbooks.rows.select("file_name").join(
        results.where("error IS NOT NULL"), "file_name", "anti"
    )
    layouts = readable_files.join(get_sheet_layouts(sheet_rows), "file_name", "left")
    layouts = materialize(derive(layouts, layout="nvl(layout, array())"))
    export_sheets(
        clean_sheets(sheet_rows, layouts),
        layouts,
        draft.new_file_folder(f"cleaned_csv_{draft.version}"),
    )
    return results


def _ingest_files(draft: Transaction, files: Files) -> None:
    """Clean or stage the files, and append each file's status and record count to the inventory."""
    tasks = [
        partial(_clean, draft, files),
        *(partial(_stage_files, draft, files, feed) for feed in FEEDS),
    ]
    hashed_files, *results = run_in_parallel(
        draft.spark, [lambda: materialize(files.with_digests()), *tasks]
    )
    file_stats = aggregate(
        union_all(results, True),
        ["file_name"],
        records="count_if(is_record)",
        error="max(error)",
    )
    entries = project(
        hashed_files.join(file_stats, "file_name", "left"),
        path="file_name",
        size_bytes="length",
        digest="digest",
        status=f"""CASE WHEN top IN ({", ".join(map(literal, FEED_NAMES))}) THEN 'staged'
            WHEN top != {literal(WORKBOOK_FOLDER)} THEN 'skipped' WHEN error IS NULL THEN 'cleaned'
            ELSE 'unreadable' END""",
        records="nvl(records, 0)",
        error="error",
    )
    draft.write(INVENTORY_TABLE, entries, append=True)


def ingest_landing_tree(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Clean, stage or report every file in a folder tree exactly once, and return the cumulative inventory.

    Files are routed by top-level folder, regardless of depth, name or extension. Files under ``workbooks``
    are cleaned into one CSV each, in a file folder ``cleaned_csv_<version>``. Files under a feed's name are
    appended to its staging table, and all others are skipped. ``first_path`` is the first path with the
    same content; duplicate files are still loaded.

    Each run processes only paths missing from ``landing_inventory`` and commits them atomically with their
    rows, so it is safe to interrupt and retry. Files must be fully written before they appear in the folder.
    """
    all_files = Landing(spark, landing, feed="").required().inventory().files
    target = Store(spark, output)
    processed_df = project(
        target.read(INVENTORY_TABLE, if_absent=_INVENTORY_COLUMNS), file_name="path"
    )
    unprocessed_df = derive(
        all_files.rows.join(processed_df, "file_name", "anti"),
        top=r"regexp_extract(file_name, r'\A([^/]*)/', 1)",
    )
    new_files = all_files.with_rows(unprocessed_df).stored()
    if not (target.has(INVENTORY_TABLE) and new_files.rows.isEmpty()):
        with target.new_version() as draft:
            _ingest_files(draft, new_files)
    inventory = target.read(INVENTORY_TABLE)
    first_paths = aggregate(inventory, ["digest"], first_path="min(path)")
    return join_skewed(inventory, first_paths, ["digest"]).select(
        "path", "size_bytes", "digest", "first_path", "status", "records"
    )
