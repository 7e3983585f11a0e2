"""Streams follow what other jobs publish, through compactions, and refuse a replaced table."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from boxreel.plans.housekeeping import compact_tables
from boxreel.plans.studies.budget import budget_study
from boxreel.plans.warehouse.load import load_warehouse
from boxreel.runtime import run_in_parallel
from boxreel.schemas import FEEDS
from boxreel.sources.store import Store
from boxreel.streaming import loads, statistics
from boxreel.streaming.end_to_end import stream_csv_to_scores
from boxreel.streaming.job import SourceReplaced
from boxreel.streaming.pace import Pace
from tests.support import arrow_table, assert_result, collect_sorted_rows, write_tables


def write_landing_files(folder, name: str, **records_by_feed: list[dict]) -> None:
    for feed in FEEDS:
        records = records_by_feed.get(feed.name, [])
        lines = [
            ",".join(str(record.get(column, "")) for column in feed.columns)
            for record in records
        ]
        (folder / feed.name).mkdir(parents=True, exist_ok=True)
        (folder / feed.name / f"{name}.csv").write_text(
            "\n".join(["header"] * feed.dialect.header + lines)
        )


def make_user_review(url: str, reviewer: str, score: int | str) -> dict:
    return {"url": url, "reviewer": reviewer, "idvscore": score, "datep": "10/2/2020"}


def critic(url: str, score: int) -> dict:
    return {
        "url": url,
        "reviewer_normalized": "kim",
        "idvscore": score,
        "date_normalized": "1/2/2020",
    }


def films(*numbers: int) -> dict[str, list[dict]]:
    figures = [
        {"production_budget": n, "theatre_count": n * n, "opening_weekend": n % 3}
        for n in numbers
    ]
    return {
        "metaclean": [
            {"url": f"u{n}", "title": n, "reldate": "1/2/2020"} for n in numbers
        ],
        "sales": [
            {"title": n, "date_normalized": "01/02/2020", **row}
            for n, row in zip(numbers, figures)
        ],
    }


def test_all_table_streams_follow_two_deliveries_and_a_compaction(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = str(tmp_path / "ware house")
    staging = write_tables(tmp_path / "staging", movie=[(1, "u1", "1", "2020-02-01")])
    sources = {
        **dict.fromkeys(
            [loads.stream_upsert_movie, loads.stream_load_user_reviews], staging
        ),
        **dict.fromkeys(
            [loads.stream_reviews_await_film, statistics.stream_weekly_review_volume],
            staging,
        ),
        **dict.fromkeys(
            [statistics.stream_window_scores, statistics.stream_budget_tests], warehouse
        ),
    }

    def deliver(name: str, **records: list[dict]) -> list:
        write_landing_files(landing, name, **records)
        loads.stream_stage_csv(spark, str(landing), staging, Pace(backlog_batches=1))
        load_warehouse(spark, staging, warehouse)
        for folder in (staging, warehouse):
            compact_tables(spark, folder)
        runs = [
            lambda job=job: job(spark, sources[job], str(tmp_path / job.__name__))
            for job in sources
        ]
        return run_in_parallel(spark, runs)

    deliver(
        "a",
        userreviews=[make_user_review("u1", "ann", 2)],
        expertreviews=[critic("u4", 70)],
        **films(1, 2, 3),
    )
    listed, added, awaited, weeks, windows, tests = deliver(
        "b",
        userreviews=[make_user_review("u1", "bo", 10)],
        expertreviews=[critic("u1", 50)],
        **films(4, 5),
    )
    assert len(Store(spark, warehouse).folders("user_reviews")) == 1
    assert collect_sorted_rows(listed, "url", "versions") == [
        (f"u{n}", 1) for n in range(1, 6)
    ]
    assert collect_sorted_rows(added, "reviewer", "idvscore") == [
        ("ann", 2),
        ("bo", 10),
    ]
    assert collect_sorted_rows(awaited, "url", "status", "reviews") == [
        ("u1", "stored", 1),
        ("u4", "released", 1),
    ]
    assert collect_sorted_rows(weeks) == [("u1", date(2020, 2, 10), 2, 2, 6)]
    assert collect_sorted_rows(windows.drop("movie_id")) == [
        (50, 1, 6, 2),
        (70, 1, None, None),
    ]
    assert_result(tests, budget_study(spark, warehouse).toArrow().to_pylist())


def test_a_plain_table_is_followed_through_later_loads_until_it_is_replaced(
    spark, tmp_path
):
    review = (1, 7, "ann", "2020-02-10", 2)
    tables = {
        "movie": [(7, "u", "T", "2020-02-01")],
        "user_reviews": [review],
        "expert_reviews": [],
    }
    source = Store(spark, write_tables(tmp_path / "in", **tables))

    def counted() -> list:
        result = statistics.stream_window_scores(
            spark, source.path, str(tmp_path / "out"), Pace(batch_bytes=1)
        )
        return collect_sorted_rows(result, "users_n")

    assert counted() == [(1,)]
    with source.new_version() as draft:
        draft.write(
            "user_reviews",
            source.read("user_reviews").union(source.read("user_reviews")),
            append=True,
        )
    assert counted() == counted() == [(3,)]
    write_tables(tmp_path / "in", user_reviews=[(*review[:4], 3)])
    with pytest.raises(SourceReplaced):
        counted()
    source.publish({"user_reviews": source.read("user_reviews")})
    with pytest.raises(SourceReplaced):
        counted()


def test_a_running_stream_notices_a_table_that_is_published_later(spark, tmp_path):
    tables = {
        "movie": [(7, "u", "T", "2020-02-01")],
        "user_reviews": [(1, 7, "ann", "2020-02-10", 2)],
    }
    source = Store(spark, write_tables(tmp_path / "in", **tables))
    output = str(tmp_path / "out")
    late = spark.createDataFrame(
        arrow_table("expert_reviews", [(1, 7, "Kim", "kim", "2020-02-01", 80)])
    )

    def wait_for(counts: list) -> None:
        deadline = time.monotonic() + 120
        columns = "users_n int, critics_n int"
        while (
            collect_sorted_rows(
                Store(spark, output).read("window_scores", columns),
                "users_n",
                "critics_n",
            )
            != counts
        ):
            assert time.monotonic() < deadline and not (
                running.done() and running.exception()
            )
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            statistics.stream_window_scores,
            spark,
            source.path,
            output,
            Pace(interval="1 second"),
        )
        try:
            wait_for([(1, None)])
            source.publish({"expert_reviews": late})
            wait_for([(1, 1)])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_review_files_reach_the_scores_once_and_the_first_file_wins(spark, tmp_path):
    stored = {"user_reviews": [(5, 1, "old", "2020-02-10", 1)], "expert_reviews": []}
    warehouse = write_tables(
        tmp_path / "stored",
        movie=[(n, f"u{n}", str(n), "2020-02-01") for n in (1, 2)],
        **stored,
    )
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")

    def scores() -> list:
        return collect_sorted_rows(
            stream_csv_to_scores(
                spark, str(landing), warehouse, output, Pace(backlog_batches=1)
            )
        )

    write_landing_files(
        landing,
        "a",
        userreviews=[
            make_user_review("u1", "ann", ""),
            make_user_review("u1", "bo", 9),
            make_user_review("u1", "old", 5),
        ],
    )
    write_landing_files(
        landing,
        "b",
        userreviews=[
            make_user_review("u1", "ann", 3),
            make_user_review("u1", "bo", 3),
            make_user_review("gone", "bo", 3),
        ],
    )
    assert scores() == [(1, 0, 2, None, None, 2, 5), (2, 0, 0, None, None, None, None)]
    write_landing_files(
        landing,
        "c",
        userreviews=[make_user_review("u1", "cy", 2), make_user_review("u1", "bo", 0)],
        expertreviews=[critic("u2", 60)],
    )
    assert scores() == [(1, 0, 3, None, None, 3, 4), (2, 1, 0, 1, 60, None, None)]
    assert (
        Store(spark, output).read("user_reviews").select("review_id").distinct().count()
        == 4
    )
    assert collect_sorted_rows(
        Store(spark, output).read("user_reviews_quarantine"), "reason"
    ) == [("unknown_film",)]


def test_packed_review_files_arrive_in_name_order(spark, tmp_path):
    files = [
        (name, "userreviews", f"u,{score},ann,10/2/2020")
        for name, score in [("b", 1), ("a", 2), ("B", 7)]
    ]
    tables = {
        "movie": [(1, "u", "T", "2020-02-01")],
        "user_reviews": [],
        "expert_reviews": [],
        "csv_exports": files,
    }
    assert collect_sorted_rows(
        stream_csv_to_scores(spark, write_tables(tmp_path, **tables))
    ) == [(1, 0, 1, None, None, 1, 7)]
