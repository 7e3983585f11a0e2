"""Check that streams ingest late-arriving files and recover from worst-case interruptions."""

import os
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from boxreel.sources.store import Store
from boxreel.streaming import loads, statistics
from tests.support import arrow_table, collect_sorted_rows, write_tables


def write_landing_batch(folder: Path, table: str, rows: list) -> None:
    landing_path = folder / f"{table}.parquet"
    landing_path.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        landing_path / f"{len(list(landing_path.iterdir()))}.parquet",
    )


def test_each_csv_file_is_staged_once_regardless_of_age(spark, tmp_path):
    landing_path = tmp_path / "in"
    output_path = str(tmp_path / "out")
    (landing_path / "userreviews").mkdir(parents=True)
    (landing_path / "userreviews" / "first.csv").write_text("u,1,a,d\nbroken\n")
    loads.stream_stage_csv(spark, str(landing_path), output_path)
    (landing_path / "userreviews_late.csv").write_text("u,,é🎬,d\n")
    os.utime(landing_path / "userreviews_late.csv", (0, 1_000_000_000))
    assert collect_sorted_rows(
        loads.stream_stage_csv(spark, str(landing_path), output_path).drop("feed")
    ) == [
        ("first.csv", 1, 0, 4),
        ("userreviews_late.csv", 1, 1, 4),
    ]
    assert collect_sorted_rows(
        Store(spark, output_path).read("userreviews_raw_quarantine"), "record"
    ) == [("broken",)]


def test_movie_upsert_keeps_latest_listing_and_stable_ids(spark, tmp_path):
    source_path = write_tables(tmp_path, movie=[(7, "a", "A", "2020-02-01")])
    output_path = str(tmp_path / "out")

    def process_batch(*listings: tuple[str, str]) -> list:
        write_landing_batch(
            tmp_path,
            "metaclean_raw",
            [
                {"url": url, "title": title, "reldate": "1/2/2020"}
                for url, title in listings
            ],
        )
        return collect_sorted_rows(
            loads.stream_upsert_movie(spark, source_path, output_path).drop("reldate")
        )

    assert process_batch(("b", "Z"), ("b", "B")) == [
        (7, "a", "A", 0, False),
        (8, "b", "B", 2, True),
    ]
    assert process_batch(("b", "Z"), ("a", "Z")) == [
        (7, "a", "Z", 1, False),
        (8, "b", "Z", 2, True),
    ]
    assert collect_sorted_rows(
        Store(spark, output_path).read("movie_clashes"), "url"
    ) == [("a",), ("b",)]


def test_review_load_keeps_first_score_and_weekly_mean_uses_lowest(spark, tmp_path):
    source_path = write_tables(
        tmp_path,
        movie=[(7, "a", "A", "2020-02-01")],
        user_reviews=[(40, 7, "bo", "2020-02-02", 1)],
    )

    def process_batch(score: str | None) -> tuple[list, list]:
        write_landing_batch(
            tmp_path, "userreviews_raw", [("a", score, "ann", "2/2/2020")]
        )
        reviews_df = loads.stream_load_user_reviews(
            spark, source_path, str(tmp_path / "reviews")
        )
        weekly_df = statistics.stream_weekly_review_volume(
            spark, source_path, str(tmp_path / "weeks")
        )
        return collect_sorted_rows(reviews_df, "idvscore"), collect_sorted_rows(
            weekly_df.drop("url")
        )

    week_start = date(2020, 1, 27)
    assert process_batch("8") == ([(8,)], [(week_start, 1, 1, 8)])
    assert process_batch("3") == ([(8,)], [(week_start, 1, 1, 3)])
    assert process_batch(None) == ([(8,)], [(week_start, 1, 1, 3)])
    assert collect_sorted_rows(
        Store(spark, tmp_path / "reviews").read("user_reviews"), "review_id"
    ) == [(40,), (41,)]


def test_unmatched_review_is_buffered_across_restart_until_listing_arrives(
    spark, tmp_path
):
    source_path = write_tables(tmp_path, movie=[])
    output_path = str(tmp_path / "out")

    def process_batch(listings: list[dict]) -> list:
        write_landing_batch(tmp_path, "metaclean_raw", listings)
        write_landing_batch(
            tmp_path, "expertreviews_raw", [("a", "Kim", None, "70", "kim", "1/2/2020")]
        )
        return collect_sorted_rows(
            loads.stream_reviews_await_film(spark, source_path, output_path),
            "status",
            "reviews",
        )

    listing = {"url": "a", "title": "A", "reldate": "1/2/2020"}
    assert process_batch([{**listing, "title": ""}]) == [("waiting", 1)]
    assert process_batch([listing]) == process_batch([listing]) == [("released", 1)]
    assert Store(spark, output_path).read("waiting_reviews").isEmpty()
