"""Workbooks, CSV files, the catalog and SQL. All file contents, damaged ones too, are made up for the tests."""

import random
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxreel.plans.end_to_end import workbooks_to_warehouse
from boxreel.plans.ingest.exports import csv_export_round_trip, sorted_sales_export
from boxreel.plans.ingest.staging import (
    stage_csv_headerless,
    stage_csv_with_header,
    tidy_staged_table,
)
from boxreel.plans.ingest.workbooks import (
    clean_expert_workbooks,
    clean_sales_workbooks,
    list_workbook_cells,
    list_workbook_headers,
)
from boxreel.runtime import create_small_table
from boxreel.schemas import HEADERLESS, WITH_HEADER
from boxreel.sources import delimited, inventory
from boxreel.sources.delimited import read_records, split_records
from boxreel.sources.files import Landing
from boxreel.sources.store import Store
from boxreel.sources.workbooks import read_sheet_rows
from boxreel.streaming.loads import stream_stage_csv
from tests.brute_force import parse_csv_records, reference_staged_records
from tests.support import (
    configured,
    sort_rows,
    read_pandas,
    collect_sorted_rows,
    make_workbook,
    write_tables,
)

EDGE_CASE_TOKENS = [
    '"',
    '"',
    "'",
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "é🎬",
    "#",
    "NULL",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_TOKENS), max_size=25).map("".join)


@pytest.fixture
def tiny_chunks(monkeypatch):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(inventory, "LINES_PER_CHUNK", 3)
    monkeypatch.setattr(inventory, "CHUNK_BYTES", 24)


@pytest.mark.parametrize(
    "dialect", [WITH_HEADER, HEADERLESS], ids=["doubled", "apostrophe"]
)
@settings(max_examples=8)
@given(texts=st.lists(edge_case_text, min_size=60, max_size=60))
def test_split_records_matches_reference_parser(spark, dialect, texts):
    texts_df = create_small_table(
        spark,
        [(str(i), text) for i, text in enumerate(texts)],
        "file_name string, text string",
    )
    expected = [
        (str(i), r)
        for i, text in enumerate(texts)
        for r in parse_csv_records(text, dialect.escape)[dialect.header :]
    ]
    assert collect_sorted_rows(
        split_records(texts_df, dialect), "file_name", "fields"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "dialect", [WITH_HEADER, HEADERLESS], ids=["doubled", "apostrophe"]
)
def test_large_file_records_are_independent_of_chunk_boundaries(
    spark, tmp_path, address, tiny_chunks, dialect
):
    rng = random.Random(8)
    texts = {
        f"sales {i}+é%20[x].csv": "\n" * 5 * i
        + "".join(rng.choices(EDGE_CASE_TOKENS, k=1500))
        + "z"
        for i in range(4)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = Landing(spark, address, ".csv").inventory().of("sales")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = collect_sorted_rows(
            read_records(files, dialect), "file_name", "fields"
        )
    expected = [
        (name, r)
        for name, text in texts.items()
        for r in parse_csv_records(text, dialect.escape)[dialect.header :]
    ]
    assert records == sort_rows(expected)


def test_unclosed_quote_in_large_file_is_quarantined_in_chunks(
    spark, tmp_path, tiny_chunks, monkeypatch
):
    monkeypatch.setattr(delimited, "LONGEST_UNCLOSED_BYTES", 50)
    unclosed_record = 'u,"stray,a,d\n' + "u,1,a,d\n" * 30
    (tmp_path / "userreviews.csv").write_text("u,0,a,d\n" * 4 + unclosed_record)
    assert (
        stage_csv_headerless(spark, str(tmp_path), str(tmp_path / "staged")).count()
        == 4
    )
    chunks = collect_sorted_rows(
        Store(spark, tmp_path / "staged").read("userreviews_raw_quarantine"), "record"
    )
    assert len(chunks) == 11 and sum(len(chunk) for (chunk,) in chunks) == len(
        unclosed_record
    )


def test_files_from_other_feeds_are_not_opened(spark, tmp_path):
    (tmp_path / "sales_1.csv").write_text("kept")
    (tmp_path / "metaclean_1.csv").write_text("gone before it is read")
    file_inventory = Landing(spark, str(tmp_path), ".csv").inventory()
    (tmp_path / "metaclean_1.csv").unlink()
    assert collect_sorted_rows(
        file_inventory.of("sales").whole(), "file_name", "content"
    ) == [("sales_1.csv", b"kept")]


def test_batch_staging_matches_reference(spark, tables):
    staged_df = stage_csv_with_header(spark, tables).union(
        stage_csv_headerless(spark, tables)
    )
    assert collect_sorted_rows(staged_df) == sort_rows(reference_staged_records(tables))


def test_streaming_staging_matches_reference(spark, tables):
    stats_by_file = {}
    for name, feed, fields in reference_staged_records(tables):
        stats_by_file.setdefault((name, feed), []).append(
            (1, fields.count(None), sum(len(field or "") for field in fields))
        )
    expected = [
        (*file_key, *map(sum, zip(*record_stats)))
        for file_key, record_stats in stats_by_file.items()
    ]
    assert collect_sorted_rows(stream_stage_csv(spark, tables)) == sorted(expected)


def test_staging_quarantines_malformed_records_and_is_idempotent(
    spark, awkward, tmp_path
):
    for _ in range(2):
        stage_csv_headerless(spark, awkward, str(tmp_path))
    staging = Store(spark, tmp_path)
    assert collect_sorted_rows(staging.read("userreviews_raw")) == [
        ("a,\r\n\"b'", "it's", "it's", "\\", "a.csv"),
        ("u/1", None, "", "NULL", "a.csv"),
    ]
    assert collect_sorted_rows(staging.read("userreviews_raw_quarantine")) == [
        ("a.csv", '1,2,3,"open\n1,2,3,4', "unclosed_quote"),
        ("a.csv", "short,row", "field_count"),
    ]


@settings(max_examples=3)
@given(
    rows=st.lists(
        st.tuples(*[st.none() | edge_case_text | st.text(max_size=5)] * 2),
        min_size=80,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_arbitrary_rows(spark, rows):
    source = Store(spark).publish(
        {"t": create_small_table(spark, rows, "a string, b string")}
    )
    expected = [tuple(None if cell == "NULL" else cell for cell in row) for row in rows]
    assert collect_sorted_rows(
        csv_export_round_trip(spark, source.path, table="t")
    ) == sort_rows(expected)


def test_sorted_export_is_globally_sorted_in_file_name_order(
    spark, sample, tmp_path, as_if_large
):
    sorted_sales_export(spark, sample, str(tmp_path))
    files = sorted(Store(spark, tmp_path).read("sorted_sales").inputFiles())
    rows = [row for file in files for row in spark.read.parquet(file).collect()]
    sort_keys = [
        (row.title is None, row.title or "", row.reldate or date.max) for row in rows
    ]
    assert len(files) > 1 and len(rows) == len(read_pandas(sample, "sales_raw"))
    assert sort_keys == sorted(sort_keys)


def test_read_sheet_rows_decodes_all_cell_types(spark):
    shared_strings = "<si><t/></si><si><r><t>rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    cells = [
        '<c r="A3" t="s"><v>0</v></c>',
        '<c t="s" s="1"><v>1</v></c>',
        "<c><f>1+1</f><v>6.4</v></c>",
        *(f'<c s="{style}"><v>43862.75</v></c>' for style in (1, 2, 3, 4)),
        '<c s="1"><v>59</v></c><c s="1"/><c t="str"><v> </v></c><c r="AA3" t="b"><v>1</v></c><c r="AB3"/>',
    ]
    workbooks = {
        "kinds": make_workbook(
            f'<row r="3">{"".join(cells)}</row><row><c/></row>', shared_strings
        ),
        "mac": make_workbook(
            '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
        ),
        "torn": make_workbook("<row><c><v>1</v></c></row><row>"),
        "wrong index": make_workbook('<row><c t="s"><v>9</v></c></row>'),
    }
    rows_df = read_sheet_rows(
        create_small_table(spark, workbooks.items(), "file_name string, content binary")
    )
    styled_values = ["2020-02-01", "2020-02-01", "43862.75", "43862.75", "1900-02-28"]
    assert collect_sorted_rows(
        rows_df.selectExpr("file_name", "row_no", "cells", "error IS NOT NULL")
    ) == [
        (
            "kinds",
            3,
            [None, "rich text\r", "6.4", *styled_values, None, " ", *[None] * 16, "1"],
            False,
        ),
        ("mac", 1, ["1904-01-02"], False),
        ("torn", None, None, True),
        ("wrong index", None, None, True),
    ]


def test_list_workbook_cells_preserves_positions_and_reports_unreadable_files(
    spark, awkward, tmp_path
):
    cells_df = list_workbook_cells(spark, awkward, str(tmp_path))
    assert collect_sorted_rows(cells_df.where("file_name = 'notes' OR row_no = 5")) == [
        ("_odd [name] 100%+.xlsx", 5, 3, " ... "),
        ("notes", 1, 1, "Note"),
        ("notes", 2, 1, "kept"),
    ]
    assert collect_sorted_rows(
        Store(spark, tmp_path).read("unreadable_files"), "file_name"
    ) == [("cut off.xlsx",)]


def test_list_workbook_headers_normalizes_column_names(spark, awkward):
    assert collect_sorted_rows(
        list_workbook_headers(spark, awkward)
        .where("file_name LIKE '_odd%'")
        .drop("file_name")
    ) == [
        (1, "Year", "year", 2, True),
        (2, "Release / Date", "release_date", 2, True),
        (3, "Title", "title", 3, True),
        (4, None, "unnamed_3", 0, False),
        (5, "Théâtre Count", "theatre_count", 2, True),
        (6, "Notes", "notes", 1, True),
        (7, "NOTES", "notes_2", 1, True),
        (8, "Editor's Note (draft?)", "editors_note_draft_", 0, False),
        (9, None, "unnamed_8", 1, True),
    ]


def test_cleans_sales_and_expert_workbook_rows(spark, awkward, as_if_large):
    sales_df = clean_sales_workbooks(spark, awkward)
    assert collect_sorted_rows(
        sales_df, "row_no", "release_date", "title", "theatre_count", "url"
    ) == [
        (2, "2020-02-01", "Bare", "2433", None),
        (4, "March 3rd", "Lonely", "12", None),
        (5, None, None, None, None),
    ]
    assert collect_sorted_rows(clean_expert_workbooks(spark, awkward)) == [
        ("../critics.xlsx", 2, "u/bare", "70", "By Zoë  O'Neil", "Feb 2 2020", None)
    ]


def test_cleaning_writes_one_csv_per_workbook_and_overwrites_on_rerun(spark, tmp_path):
    def clean_and_read_csvs(source_dir: str, name: str) -> dict[str, str]:
        (tmp_path / source_dir / name).parent.mkdir(parents=True)
        (tmp_path / source_dir / name).write_bytes(
            make_workbook([["Title", "Empty", "Extra"], ["É..", None, "a,b"], [" "]])
        )
        clean_sales_workbooks(spark, str(tmp_path / source_dir), str(tmp_path / "out"))
        csv_dir = Path(Store(spark, tmp_path / "out").file_folders["sales_csv"])
        return {file.name: file.read_text("utf-8") for file in csv_dir.iterdir()}

    expected = 'title,extra\nÉ,"a,b"\nNULL,NULL\n'
    assert clean_and_read_csvs("flat", "sales_1.xlsx") == {"sales_1.csv": expected}
    assert clean_and_read_csvs("by feed", "sales/may.xlsx") == {"may.csv": expected}


def test_cleaning_preserves_all_non_empty_sample_rows(spark, sample):
    non_empty_df = (
        list_workbook_cells(spark, sample)
        .where("row_no > 1")
        .select("file_name", "row_no")
        .distinct()
    )
    cleaned_rows = [
        row
        for job in (clean_expert_workbooks, clean_sales_workbooks)
        for row in collect_sorted_rows(job(spark, sample), *non_empty_df.columns)
    ]
    assert cleaned_rows == collect_sorted_rows(non_empty_df)


def test_tidy_staged_table_normalizes_columns_and_values(spark):
    rows = [
        (' "A..." ', "NULL", "|x", 1),
        (" ", None, "\\N", None),
        ('"NULL"', " n/a", "|NULL", None),
    ]
    source = Store(spark).publish(
        {
            "t": create_small_table(
                spark,
                rows,
                "Title string, Empty string, `Títle` string, `No. Seats` int",
            )
        }
    )
    cleaned_df = tidy_staged_table(spark, source.path, "t")
    assert cleaned_df.columns == ["title", "title_2", "no_seats"]
    assert collect_sorted_rows(cleaned_df) == [("A", "x", 1)]


def test_tidy_staged_table_removes_null_markers(spark, sample):
    cells = {
        cell.upper()
        for row in tidy_staged_table(spark, sample).collect()
        for cell in row
        if cell is not None
    }
    assert not cells & {"", "NULL", "N/A", "\\N"}


def test_workbooks_to_warehouse_is_idempotent(spark, awkward, tmp_path):
    warehouse = write_tables(
        tmp_path,
        movie=[
            (1, "u/bare", "Bare", "2020-02-01"),
            (2, "u/lonely", "Lonely", "2003-03-03"),
        ],
    )
    first_run, second_run = (
        collect_sorted_rows(
            workbooks_to_warehouse(spark, awkward, warehouse),
            "table_name",
            "rows_inserted",
        )
        for _ in range(2)
    )
    assert first_run == [
        ("distribution", 2),
        ("expert_reviews", 1),
        ("movie", 0),
        ("performance", 2),
    ]
    assert {inserted for _, inserted in second_run} == {0}
    assert collect_sorted_rows(Store(spark, warehouse).read("expert_reviews")) == [
        (1, 1, "By Zoë  O'Neil", "zoe o'neil", date(2020, 2, 2), 70)
    ]


def test_jobs_accept_empty_input(spark, empty):
    assert (
        clean_sales_workbooks(spark, empty).isEmpty()
        and list_workbook_headers(spark, empty).isEmpty()
    )
