"""Read and clean folders of workbooks.

``source`` is a landing folder of ``.xlsx`` files, or a folder that holds them packed in a table
named ``workbooks``. Corrupt or empty files are listed in ``unreadable_files``, and files with an
unrecognised feed or file type in ``skipped_files``. Neither case fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.csv import NULL_TOKEN, Dialect, to_csv_line
from boxreel.functions.frames import derive, project
from boxreel.functions.sql import literal
from boxreel.operators.cleaning import (
    clean_sheets,
    extract_named_columns,
    get_non_empty_cells,
    get_sheet_columns,
    get_sheet_layouts,
)
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import CRITIC_FEED, SALES_FEED, WIDE_REVIEW_BASE_COLUMNS
from boxreel.sources.delimited import read_records
from boxreel.sources.files import (
    FileBatch,
    Landing,
    resolve_input_files,
    unescape_file_name,
    escape_file_name,
    write_files,
)
from boxreel.sources.store import Transaction, Store
from boxreel.sources.workbooks import read_sheet_rows

PACKED_WORKBOOKS = "workbooks"
# Expected sheet columns for each feed, after header normalisation.
SHEET_COLUMNS = {
    SALES_FEED.name: ("year", *SALES_FEED.columns[1:-1]),
    CRITIC_FEED.name: WIDE_REVIEW_BASE_COLUMNS,
}


def list_workbook_files(
    spark: SparkSession, source: str, *feeds: str, feed: str | None = None
) -> FileBatch:
    return (
        Landing.at(spark, source, ".xlsx", PACKED_WORKBOOKS, feeds, feed)
        .required()
        .inventory()
    )


def decode_workbooks(files: FileBatch, *feeds: str) -> DataFrame:
    """Read the feeds' workbooks and materialise the sheet rows so they are decoded only once."""
    return materialize(read_sheet_rows(files.of(*feeds)))


def write_file_reports(
    draft: Transaction, files: FileBatch, sheet_rows: DataFrame, *feeds: str
) -> None:
    """Write ``unreadable_files`` and ``skipped_files`` for the given feeds, or for all files if none are given."""
    corrupt_files = sheet_rows.where("error IS NOT NULL").select("file_name", "error")
    missing_or_empty_files = (
        files.listing(*feeds)
        .where("problem IN ('missing', 'empty')")
        .select("file_name", "problem")
    )
    skipped_files = files.skipped(*SHEET_COLUMNS) if feeds else files.skipped()
    draft.write_all(
        {
            "unreadable_files": corrupt_files.union(missing_or_empty_files),
            "skipped_files": skipped_files,
        }
    )


def export_sheets(cleaned_df: DataFrame, layouts: DataFrame, folder: str) -> None:
    """Write one CSV file per workbook, streaming rows in sheet order. The sheet row limit bounds the file size.

    ``a.xlsx`` becomes ``a.csv``. Any other name gets the suffix ``~.csv`` to avoid collisions.
    """
    headers = project(layouts, "file_name", row_no="1", values="layout.column_name")
    csv_name = F.regexp_replace(
        F.concat(escape_file_name("file_name"), F.lit("~.csv")),
        r"(?<!~)\.xlsx~(?=\.csv\z)",
        "",
    )
    lines = headers.unionByName(cleaned_df.drop("names")).withColumns(
        {"name": csv_name, "line": to_csv_line("values")}
    )
    write_files(project(lines, "name", "line", line_no="row_no"), folder)


def _read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by ``export_sheets``, restoring the original workbook names."""
    stem = "left(file_name, length(file_name) - 4)"
    workbook_name = unescape_file_name(
        f"IF(endswith({stem}, '~'), left({stem}, length({stem}) - 1), concat({stem}, '.xlsx'))"
    )
    files = Landing(spark, folder, ".csv", feed="").inventory().of()
    records = read_records(
        files.with_rows(derive(files.rows, file_name=workbook_name)),
        Dialect(header=False),
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY position)"
    return project(
        records,
        "file_name",
        record_no=f"row_number() {file_window} - 1",
        header=f"first(fields) {file_window}",
        cells=f"transform(fields, cell -> nullif(cell, {literal(NULL_TOKEN)}))",
    ).where("record_no > 0")


def _clean_workbooks(
    spark: SparkSession, source: str, output: str | None, feed: str, any_name: bool
) -> DataFrame:
    """Clean one feed's workbooks and write them to the file folder ``<feed>_csv`` and the table ``<feed>_clean``.

    The CSV files keep all non-empty columns. The table has the feed's expected columns.
    """
    files = list_workbook_files(spark, source, feed, feed=feed if any_name else None)
    target = Store(spark, output)
    sheet_rows = decode_workbooks(files, feed)

    def clean_and_write(draft: Transaction) -> None:
        layouts = materialize(get_sheet_layouts(sheet_rows))
        cleaned_df = materialize(clean_sheets(sheet_rows, layouts))
        run_in_parallel(
            spark,
            [
                lambda: export_sheets(
                    cleaned_df, layouts, draft.new_file_folder(f"{feed}_csv")
                ),
                lambda: draft.write(
                    f"{feed}_clean",
                    extract_named_columns(cleaned_df, SHEET_COLUMNS[feed]),
                ),
            ],
        )

    with target.new_version() as draft:
        tasks = [
            lambda: clean_and_write(draft),
            lambda: write_file_reports(draft, files, sheet_rows, feed),
        ]
        run_in_parallel(spark, tasks)
    return target.read(f"{feed}_clean")


def clean_sales_workbooks(
    spark: SparkSession, source: str, output: str | None = None, any_name: bool = False
) -> DataFrame:
    """Convert the box-office workbooks to CSV files with normalised headers and text, and return the cleaned rows.

    If ``any_name`` is true, every workbook in ``source`` is treated as a box-office workbook.
    """
    return _clean_workbooks(spark, source, output, SALES_FEED.name, any_name)


def clean_expert_workbooks(
    spark: SparkSession, source: str, output: str | None = None, any_name: bool = False
) -> DataFrame:
    """Convert the critic-review workbooks to CSV files with normalised headers and text, and return the cleaned rows.

    If ``any_name`` is true, every workbook in ``source`` is treated as a critic-review workbook.
    """
    return _clean_workbooks(spark, source, output, CRITIC_FEED.name, any_name)


def clean_named_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Clean workbooks with any name or schema, writing one CSV file per workbook to ``cleaned_csv``.

    ``source`` and ``more`` are file or folder paths. Returns the records read back from the written files.
    """
    files = resolve_input_files(
        spark, dict.fromkeys([source, *more], ""), ".xlsx", PACKED_WORKBOOKS
    )
    sheet_rows = decode_workbooks(files)
    layouts = materialize(get_sheet_layouts(sheet_rows))
    with Store(spark, output).new_version() as draft:
        folder = draft.new_file_folder("cleaned_csv")
        run_in_parallel(
            spark,
            [
                lambda: export_sheets(
                    clean_sheets(sheet_rows, layouts), layouts, folder
                ),
                lambda: write_file_reports(draft, files, sheet_rows),
            ],
        )
    return _read_exported_records(spark, folder)


def _read_all_sheet_rows(
    spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    files = list_workbook_files(spark, source)
    sheet_rows = decode_workbooks(files)
    with Store(spark, output).new_version() as draft:
        write_file_reports(draft, files, sheet_rows)
    return sheet_rows


def list_workbook_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the non-empty cells on each workbook's first sheet, with their row and column positions."""
    return get_non_empty_cells(_read_all_sheet_rows(spark, source, output))


def list_workbook_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List each workbook's columns with their normalised names and completeness, to detect schema drift."""
    return get_sheet_columns(_read_all_sheet_rows(spark, source, output))
