"""Tests that files are read consistently or reported, regardless of name, size or corruption.

All file contents, including corrupt ones, are synthetic.
"""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from boxreel.plans import end_to_end
from boxreel.plans.ingest.exports import csv_export_round_trip
from boxreel.plans.ingest.staging import append_csv_to_staging, stage_csv
from boxreel.plans.ingest.workbooks import clean_named_workbooks, clean_sales_workbooks
from boxreel.runtime import create_small_table
from boxreel.schemas import HEADERLESS, WITH_HEADER
from boxreel.sources import delimited, inventory, workbooks
from boxreel.sources.files import Landing
from boxreel.sources.store import Store
from tests.brute_force import parse_csv_records
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    make_workbook,
    write_folder,
    write_tables,
)

WORKBOOK = make_workbook(
    [["Title", "Empty", "Note"], ["A...", None, "NULL"], [], ['"', None, "x,y"]]
)
RECORDS = [(1, ["title", "note"], ["A", None]), (2, ["title", "note"], [None, "x,y"])]


@pytest.mark.parametrize(
    "dialect", [WITH_HEADER, HEADERLESS], ids=["doubled", "apostrophe"]
)
def test_chunked_and_whole_file_csv_readers_return_same_records_in_order(
    spark, tmp_path, address, monkeypatch, dialect
):
    bodies = ["a,b\nc,é", "\na", "", "\n\n", '"q\n1\n2\n3",b\nc', 'a\n"open\n1\n2']
    texts = [
        bom + body + line_ending
        for bom in ("", "\ufeff")
        for body in bodies
        for line_ending in ("", "\n", "\r", "\r\n")
    ]
    write_folder(tmp_path, {f"{i:02}": text.encode() for i, text in enumerate(texts)})
    files = Landing(spark, address, feed="").inventory().of()
    reference_records = [
        parse_csv_records(text, dialect.escape)[dialect.header :] for text in texts
    ]
    expected = [
        (f"{i:02}", record)
        for i, records in enumerate(reference_records)
        for record in records
    ]
    monkeypatch.setattr(inventory, "LINES_PER_CHUNK", 2)
    monkeypatch.setattr(inventory, "CHUNK_BYTES", 3)
    for limit in (3, 1000):
        monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", limit)
        records = collect_sorted_rows(
            delimited.read_records(files, dialect), "file_name", "position", "fields"
        )
        assert [(name, fields) for name, _, fields in records] == expected


def test_csv_round_trip_preserves_record_spanning_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(inventory, "CHUNK_BYTES", 15)
    monkeypatch.setattr(delimited, "LONGEST_UNCLOSED_BYTES", 50)
    rows = [("long", "line\n" * 500), ("short", "x")]
    source = Store(spark).publish(
        {"t": create_small_table(spark, rows, "a string, b string")}
    )
    assert (
        collect_sorted_rows(csv_export_round_trip(spark, source.path, table="t"))
        == rows
    )


def test_decoder_returns_full_sheet_or_error_row_on_byte_corruption():
    rng = random.Random(0)
    central_dir_offset = WORKBOOK.index(b"PK\x01\x02")
    mutations = [
        (offset, value)
        for offset in range(central_dir_offset, len(WORKBOOK))
        for value in (0, 8, 12, 14, 255)
    ]
    for offset, value in mutations + [
        (rng.randrange(central_dir_offset), rng.randrange(256)) for _ in range(500)
    ]:
        corrupted = WORKBOOK[:offset] + bytes([value]) + WORKBOOK[offset + 1 :]
        batches = workbooks._decode_workbooks(
            [pa.record_batch({"file_name": ["f"], "content": [corrupted]})]
        )
        rows = [
            (row["row_no"], row["error"] is None)
            for batch in batches
            for row in batch.to_pylist()
        ]
        assert rows in ([(None, False)], [(1, True), (2, True), (4, True)])


def test_large_sheet_decodes_to_bounded_batches_or_single_error_row(monkeypatch):
    monkeypatch.setattr(workbooks, "_BATCH_BYTES", 1000)
    rows_xml = "<row><c><v>1</v></c></row>" * 1000
    files = pa.record_batch(
        {
            "file_name": ["a", "b"],
            "content": [make_workbook(rows_xml), make_workbook(rows_xml + "<row>")],
        }
    )
    assert [
        len(batch) for batch in workbooks._decode_workbooks([files]) if len(batch)
    ] == [100] * 10 + [1]


def test_landing_folder_ignores_case_and_reports_unprocessed_files(spark, tmp_path):
    valid_names = [
        "sales_a.xlsx",
        "sales_a.XLSX",
        "Sales.xlsx",
        f"SALES/{'語' * 60}.xlsx",
        "sales/_1.xlsx",
    ]
    files = dict.fromkeys(
        [*valid_names, "2019.xlsx", "sales.txt", "expertreviews.xlsx"], WORKBOOK
    ) | {"sales_0.xlsx": b""}
    source = write_folder(tmp_path / "in é", files)
    output = str(tmp_path / "out")
    cleaned_df = clean_sales_workbooks(spark, source, output)
    assert {name for (name,) in collect_sorted_rows(cleaned_df, "file_name")} == {
        name.split("/")[-1] for name in valid_names
    }
    store = Store(spark, output)
    output_names = {
        file.name for file in Path(store.file_folders["sales_csv"]).iterdir()
    }
    assert output_names == {
        "sales_a.csv",
        "sales_a.XLSX~.csv",
        "Sales.csv",
        f"{'語' * 60}.csv",
        "%5F1.csv",
    }
    assert collect_sorted_rows(store.read("unreadable_files")) == [
        ("sales_0.xlsx", "empty")
    ]
    assert collect_sorted_rows(store.read("skipped_files")) == [
        ("2019.xlsx", "unknown_feed"),
        ("sales.txt", "other_extension"),
    ]
    assert (
        clean_sales_workbooks(spark, f"{source}/2019.xlsx", any_name=True).count() == 2
    )


def test_packed_workbooks_with_edge_case_names_are_cleaned_and_read_back(
    spark, tmp_path
):
    names = [
        "a",
        "a.xlsx",
        "a~",
        "a~.xlsx",
        "a.csv",
        ".xlsx",
        "_a:b/c\\d%41+*.gz",
        "x._COPYING_",
        "🎬" * 180 + ".xlsx",
    ]
    names += ["", "..", "line\nbreak"]
    source = write_tables(
        tmp_path, workbooks=[(name, "Any / Feed", WORKBOOK) for name in names]
    )
    expected = [(name, *record) for name in names for record in RECORDS]
    assert collect_sorted_rows(clean_named_workbooks(spark, source)) == sort_rows(
        expected
    )


def test_named_workbooks_do_not_overwrite_each_other(spark, tmp_path):
    write_folder(
        tmp_path,
        {
            "a/b.xlsx": WORKBOOK,
            "a/notes.txt": b"x",
            "c/b.xlsx": WORKBOOK,
            "_d.bin": WORKBOOK,
            "e": b"",
        },
    )
    paths = [
        str(tmp_path / name) for name in ("a", "c/b.xlsx", "_d.bin", "e", "gone.xlsx")
    ]
    cleaned_df = clean_named_workbooks(
        spark, paths[0], str(tmp_path / "out"), paths[1:]
    )
    names = [f"{paths[0]}/b.xlsx", *paths[1:3]]
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        (name, *record) for name in names for record in RECORDS
    )
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("unreadable_files")) == [
        (paths[3], "empty"),
        (paths[4], "missing"),
    ]
    assert collect_sorted_rows(store.read("skipped_files")) == [
        (f"{paths[0]}/notes.txt", "other_extension")
    ]


def test_packed_files_are_appended_to_their_feed_tables(spark, tmp_path):
    files = [
        ("sales.txt", "userreviews", 'u,,"",d\nshort\n'),
        ("b", "userreviews", ""),
        ("c", "Sales", "x"),
    ]
    folder = write_tables(
        tmp_path, csv_exports=files, userreviews_raw=[("old", "1", "ann", None)]
    )
    assert collect_sorted_rows(
        append_csv_to_staging(spark, folder, staging=folder)
    ) == [
        ("userreviews_raw", None, ["old", "1", "ann", None]),
        ("userreviews_raw", "sales.txt", ["u", None, "", "d"]),
    ]
    expected_report = [
        ("b", 0, 0, "empty"),
        ("c", 0, 0, "unknown_feed"),
        ("sales.txt", 1, 1, None),
    ]
    assert (
        collect_sorted_rows(Store(spark, folder).read("appended_files"))
        == expected_report
    )


def test_named_file_is_staged_to_specified_feed_table(spark, tmp_path):
    file_path = f"{tmp_path}/Sales 2019.dat"
    missing_path = f"{tmp_path}/gone"
    staging = f"{tmp_path}/staging"
    Path(file_path).write_text("u,1,a,d")
    assert collect_sorted_rows(stage_csv(spark, file_path, staging, "userreviews")) == [
        ("Sales 2019.dat", "userreviews", [*"u1ad"])
    ]
    assert (
        append_csv_to_staging(
            spark, file_path, "userreviews", staging, {missing_path: "sales"}
        ).count()
        == 2
    )
    assert collect_sorted_rows(Store(spark, staging).read("appended_files")) == [
        (file_path, 1, 0, None),
        (missing_path, 0, 0, "missing"),
    ]
    with pytest.raises(FileNotFoundError):
        stage_csv(spark, missing_path, staging)


def test_resumed_run_restages_modified_file_with_unchanged_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(end_to_end, "load_delivery", lambda *_, **__: 1 / 0)

    def run_until_staged() -> tuple[int, list]:
        with pytest.raises(ZeroDivisionError):
            end_to_end.release_study_from_csv(
                spark, f"{tmp_path}/in", f"{tmp_path}/out"
            )
        staging = Store(spark, tmp_path / "out" / "staging")
        return staging.version, collect_sorted_rows(
            staging.read("userreviews_raw"), "reviewer"
        )

    write_folder(tmp_path / "in", {"userreviews/a.csv": b"u,1,ann,d"})
    assert run_until_staged() == run_until_staged() == (1, [("ann",)])
    write_folder(tmp_path / "in", {"userreviews/a.csv": b"u,1,bob,d"})
    assert run_until_staged() == (2, [("bob",)])
