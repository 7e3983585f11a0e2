"""Test that review archive loads touch only the affected month partitions and keep the index in sync."""

from datetime import date
from pathlib import Path

import pytest

from boxreel.filesystem import StoragePath
from boxreel.plans.warehouse.archive import (
    add_to_review_archive,
    build_review_archive,
    read_archive_month,
)
from boxreel.sources.store import Store
from tests.support import collect_sorted_rows, write_tables

SUMMARY_COLUMNS = (
    "month",
    "status",
    "rows_before",
    "rows_inserted",
    "films",
    "score_sum",
)


def test_incremental_loads_do_not_read_or_write_unaffected_months(
    spark, tmp_path, monkeypatch
):
    existing_reviews = [
        (7, 1, "ann", "2020-01-31", 2),
        (900, 1, "ann", "2020-02-01", 3),
        (8, 55, "ann", "2020-03-01", None),
    ]
    tables = {
        "movie": [(1, "u", "T", "2020-01-01")],
        "user_reviews": existing_reviews,
        "expert_reviews": [],
    }
    warehouse = write_tables(tmp_path / "warehouse", **tables)
    archive = str(tmp_path / "archive")
    build_review_archive(spark, warehouse, archive)
    # Corrupt the February partition so that any attempt to read it fails.
    (february_file,) = Path(archive).glob("**/months=2020-02_2020-02/*.parquet")
    february_file.write_bytes(b"not a table")

    def load_batch(name: str, *reviews: tuple) -> list[tuple]:
        if not (tmp_path / name).exists():
            write_tables(
                tmp_path / name, userreviews_raw=list(reviews), expertreviews_raw=[]
            )
        return collect_sorted_rows(
            add_to_review_archive(spark, str(tmp_path / name), archive, warehouse),
            *SUMMARY_COLUMNS
        )

    first_batch = [
        ("u", "9", "ann", "31/1/2020"),
        ("u", "4", "bo", "2/3/2020"),
        ("u", "5", "bo", "1/1/1900"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "create_text", lambda *_: 1 / 0)
        load_batch("first", *first_batch, ("unknown", "1", "bo", "2/2/2020"))
    unchanged = [
        ("2020-01", "unchanged", 1, 0, 1, 2),
        ("2020-02", "unchanged", 1, 0, 1, 3),
    ]
    expected = [
        ("1900-01", "created", 0, 1, 1, 5),
        *unchanged,
        ("2020-03", "extended", 1, 1, 2, 4),
    ]
    assert load_batch("first") == load_batch("first") == expected
    assert collect_sorted_rows(
        Store(spark, archive).read("user_reviews_quarantine"), "reason"
    ) == [("unknown_film",)]

    expected = [
        ("1900-01", "extended", 1, 1, 1, 11),
        *unchanged,
        ("2020-03", "unchanged", 2, 0, 2, 4),
    ]
    assert load_batch("second", ("u", "6", "cy", "9/1/1900")) == expected
    assert [partition.name for partition in Path(archive).glob("v3-*/*/months=*")] == [
        "months=1900-01_1900-01"
    ]
    month_df = read_archive_month(spark, archive, "user_reviews", "1900-01")
    (older_id, _), (newer_id, review_date) = collect_sorted_rows(
        month_df, "review_id", "datep"
    )
    assert 900 < older_id < newer_id and review_date == date(1900, 1, 9)


def test_rejects_missing_archive_and_invalid_month(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Build it first"):
        add_to_review_archive(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError, match="yyyy-MM"):
        read_archive_month(spark, str(tmp_path), "user_reviews", "2020-13")
