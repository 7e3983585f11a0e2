"""No file of a folder is overlooked, on any file system. All contents, damaged ones too, are made up for the tests."""

import hashlib
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import TaskContext

from boxreel import runtime
from boxreel.filesystem import StoragePath
from boxreel.functions.frames import project
from boxreel.plans.ingest.landing import INVENTORY_TABLE, ingest_landing_tree
from boxreel.plans.ingest.staging import stage_csv
from boxreel.plans.ingest.workbooks import clean_named_workbooks
from boxreel.runtime import create_small_table
from boxreel.schemas import HEADERLESS
from boxreel.sources import delimited, files, inventory
from boxreel.sources.inventory import Files
from boxreel.sources.store import Store
from boxreel.streaming.loads import stream_stage_csv
from boxreel.streaming.pace import Pace
from tests.support import (
    measure_counter_delta,
    collect_sorted_rows,
    make_workbook,
    write_folder,
    write_tables,
)

EDGE_CASE_NAMES = [
    "a",
    "_b",
    ".c",
    "x/y/_d",
    "_old/e",
    ".git/k=1/f [g] é%20+",
    "_SUCCESS",
    "h.gz",
    "i._COPYING_",
]
WORKBOOK = make_workbook([["Title"], ["A..."], ["B"]])


def read_folder_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_all_files_are_listed_and_read_in_place(spark, tmp_path, address, monkeypatch):
    monkeypatch.setattr(inventory, "_FOLDERS_PER_WALK", 2)
    monkeypatch.setattr(inventory, "_FILES_PER_PAGE", 4)
    contents = {name: name.encode() + b"\xff" for name in EDGE_CASE_NAMES}
    write_folder(tmp_path, contents | {"x/empty": b""})
    input_files = Files.under(spark, address)
    root = StoragePath(spark, address)
    assert input_files.direct == (address == str(tmp_path))
    assert dict(collect_sorted_rows(input_files.whole(), "path", "content")) == {
        f"{root}/{name}": data for name, data in contents.items()
    }
    digests = {
        f"{root}/{name}": hashlib.sha256(data).hexdigest()
        for name, data in read_folder_files(tmp_path).items()
    }
    assert (
        dict(collect_sorted_rows(input_files.with_digests(), "path", "digest"))
        == digests
    )
    write_folder(tmp_path, {"_old/.new": b""})
    assert Files.under(spark, address).fingerprint() != input_files.fingerprint()


def test_batch_and_stream_stage_and_report_the_same_files(spark, tmp_path, address):
    names = [f"{name}.csv" for name in EDGE_CASE_NAMES]
    unmatched_files = {"_old/sales.csv": b"x", "userreviews/.upload.tmp": b"x"}
    write_folder(
        tmp_path / "in",
        {f"userreviews/{name}": b"u,1,a,d" for name in names} | unmatched_files,
    )
    stage_csv(spark, f"{address}/in", f"{address}/batch")
    stream_stage_csv(
        spark, f"{address}/in", f"{tmp_path}/stream", Pace(backlog_batches=2)
    )
    for staging in (
        Store(spark, tmp_path / "batch"),
        Store(spark, tmp_path / "stream"),
    ):
        assert collect_sorted_rows(staging.read("userreviews_raw")) == [
            (*"u1ad", name) for name in sorted(names)
        ]
        skipped = collect_sorted_rows(staging.read("skipped_files"))
        assert skipped == [
            (".upload.tmp", "other_extension"),
            ("sales.csv", "unknown_feed"),
        ]


def test_running_stream_discovers_new_hidden_file(spark, tmp_path):
    landing = write_folder(tmp_path / "in", {"userreviews/a.csv": b"u,1,a,d"})
    output = str(tmp_path / "out")

    def wait_for_row_count(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            Store(spark, output).read("userreviews_raw", "url string").count()
            != expected_count
        ):
            assert time.monotonic() < deadline and not (
                stream_future.done() and stream_future.exception()
            )
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_stage_csv, spark, landing, output, Pace(interval="1 second")
        )
        try:
            wait_for_row_count(1)
            write_folder(tmp_path, {"upload": b"u,2,a,d"})
            os.link(tmp_path / "upload", tmp_path / "in/userreviews/_b.csv")
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_large_file_is_read_without_copy_or_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(inventory, "CHUNK_BYTES", 100_000)
    lines = [
        f'u,1,"{hashlib.sha512(bytes(n)).hexdigest()}\n",d\n' for n in range(10_000)
    ]
    input_files = (
        files.Landing(
            spark, write_folder(tmp_path, {"_big": "".join(lines).encode()}), feed=""
        )
        .inventory()
        .of()
    )

    def check_record_count() -> None:
        assert (
            delimited.read_records(input_files, HEADERLESS)
            .where("size(fields) = 4")
            .count()
            == 10_000
        )

    assert all(
        measure_counter_delta(spark, counter, check_record_count)
        < input_files.size / 20
        for counter in ("bytesWritten", "shuffleBytesWritten")
    )


def test_workbook_cleaning_supports_remote_input_output_and_scratch_paths(
    spark, tmp_path, remote, monkeypatch
):
    monkeypatch.setattr(runtime, "_shared_folder", lambda _: f"{remote}/scratch")
    write_tables(tmp_path / "packed", workbooks=[("_a.xlsx", "any", WORKBOOK)])
    write_folder(tmp_path / "in", {"x/y/_b.xlsx": WORKBOOK})
    cleaned_df = clean_named_workbooks(
        spark, f"{remote}/packed", f"{remote}/out", [f"{remote}/in"]
    )
    names = [f"{remote}/in/x/y/_b.xlsx", f"{remote}/packed/_a.xlsx"]
    assert collect_sorted_rows(cleaned_df, "file_name", "cells") == [
        (name, [title]) for name in names for title in "AB"
    ]


def test_failed_write_task_leaves_no_orphan_files(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made up for the test")

    def project_and_fail(*args, **kwargs):
        return project(*args, **kwargs).mapInArrow(
            fail_first_attempt, "key string, line string"
        )

    monkeypatch.setattr(files, "project", project_and_fail)
    lines = [
        (name, -number, f"{number}")
        for name in ("a.csv", "b/_c")
        for number in range(3)
    ]
    files.write_files(
        create_small_table(spark, lines, "name string, line_no int, line string"),
        str(tmp_path / "out"),
    )
    assert read_folder_files(tmp_path) == dict.fromkeys(
        ["out/a.csv", "out/b/_c"], b"2\n1\n0\n"
    )


def test_landing_tree_is_ingested_exactly_once_across_restarts_and_new_files(
    spark, tmp_path, monkeypatch
):
    tree = {
        "workbooks/_old/.a": WORKBOOK,
        "workbooks/blank": make_workbook([]),
        "workbooks/torn": WORKBOOK[:99],
        "workbooks/0": b"",
    }
    tree |= {
        "userreviews/x/y/_b": b"u,1,a,d\nshort\nu,1,a,d",
        "sales/0": b"",
        "Sales/c.csv": b"x",
        "metaclean": b"x",
    }
    landing = write_folder(tmp_path / "in", tree)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "create_text", lambda *_: 1 / 0)
        ingest_landing_tree(spark, landing, output)
    assert collect_sorted_rows(
        ingest_landing_tree(spark, landing, output),
        "path",
        "first_path",
        "status",
        "records",
    ) == [
        ("Sales/c.csv", "Sales/c.csv", "skipped", 0),
        ("metaclean", "Sales/c.csv", "skipped", 0),
        ("sales/0", "sales/0", "staged", 0),
        ("userreviews/x/y/_b", "userreviews/x/y/_b", "staged", 2),
        ("workbooks/0", "sales/0", "unreadable", 0),
        ("workbooks/_old/.a", "workbooks/_old/.a", "cleaned", 2),
        ("workbooks/blank", "workbooks/blank", "cleaned", 0),
        ("workbooks/torn", "workbooks/torn", "unreadable", 0),
    ]

    write_folder(tmp_path / "in", {"userreviews/.copy": tree["userreviews/x/y/_b"]})
    for _ in range(2):
        duplicates_df = ingest_landing_tree(spark, landing, output).where(
            "first_path = 'userreviews/.copy'"
        )
    store = Store(spark, output)
    assert (
        duplicates_df.count(),
        store.version,
        store.read(INVENTORY_TABLE).count(),
    ) == (2, 2, 9)
    assert store.read("userreviews_raw").count() == 4
    assert collect_sorted_rows(
        store.read("userreviews_raw_quarantine"), "file_name"
    ) == collect_sorted_rows(duplicates_df, "path")
    output_contents = [
        data
        for folder in store.file_folders.values()
        for data in read_folder_files(Path(folder)).values()
    ]
    assert sorted(output_contents) == [b"\n", b"title\nA\nB\n"]
