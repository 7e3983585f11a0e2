"""Tests that table layouts limit the I/O of small changes to large tables without affecting results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boxreel.plans.end_to_end import release_study_bucketed
from boxreel.plans.housekeeping import compact_tables
from boxreel.plans.studies.release import release_study, release_study_dataset
from boxreel.plans.studies.release_data import build_release_dataset
from boxreel.plans.warehouse.corrections import apply_corrections
from boxreel.plans.warehouse.load import load_movie, load_user_reviews
from boxreel.plans.warehouse.maintenance import change_film_id, purge_undated_sales
from boxreel.sources.layout import Layout, parse_month
from boxreel.sources.store import Store
from boxreel.streaming.loads import stream_load_user_reviews
from boxreel.streaming.pace import Pace
from boxreel.streaming.statistics import stream_weekly_review_volume
from tests.support import (
    arrow_table,
    assert_result,
    sort_rows,
    measure_counter_delta,
    collect_sorted_rows,
    write_parts,
    write_tables,
)

FILMS = range(2000)
DAY = date(2020, 2, 1)


@pytest.fixture
def warehouse(tmp_path) -> str:
    """Create a warehouse with each table split across ten files."""
    return write_parts(
        tmp_path / "ware house [1]",
        10,
        movie=[(n, f"u{n}", f"Film {n}", DAY) for n in FILMS],
        performance=[(n, n, None, 1) for n in [*FILMS, 7000]],
        distribution=[(n, 1, n, 1) for n in FILMS],
        user_reviews=[(n, n, "ann", DAY, 5) for n in FILMS],
        expert_reviews=[(n, n, None, "kim", DAY, 50) for n in FILMS[1000:]],
    )


def count_rows_written(folder: str, table: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(folder).glob(f"v*/{table}-*/**/*.parquet")
    )


@pytest.mark.parametrize(
    "job", [load_user_reviews, stream_load_user_reviews, stream_weekly_review_volume]
)
def test_incremental_load_prunes_unaffected_month_partitions(spark, tmp_path, job):
    def measure_bytes_read(rows_per_month: int) -> int:
        other_month_reviews = [
            ("u", "5", f"user {n}", f"1/{month}/2020")
            for month in (2, 3, 4)
            for n in range(rows_per_month)
        ]
        redelivered_reviews = [("u", "5", "ann", f"1/{month}/2020") for month in (1, 5)]
        tables = {
            "movie": [(1, "u", "T", DAY)],
            "user_reviews": [],
            "userreviews_raw": other_month_reviews + redelivered_reviews,
        }
        source = Store(spark, write_tables(tmp_path / str(rows_per_month), **tables))
        job_args = (
            [source.path]
            if job is load_user_reviews
            else [f"{source.path}/out", Pace(backlog_batches=1)]
        )
        job(spark, source.path, *job_args)
        second_batch = arrow_table(
            "userreviews_raw", [*redelivered_reviews, ("u", "5", "bo", "9/1/2020")]
        )
        with Store(spark, source.path).new_version() as draft:
            draft.write(
                "userreviews_raw",
                spark.createDataFrame(second_batch),
                append=job is not load_user_reviews,
            )
        bytes_read = measure_counter_delta(
            spark, "bytesRead", lambda: job(spark, source.path, *job_args)
        )
        table = (
            "review_scores" if job is stream_weekly_review_volume else "user_reviews"
        )
        assert (
            Store(spark, job_args[0]).read(table).count()
            == len(other_month_reviews) + 3
        )
        return bytes_read

    assert measure_bytes_read(100_000) < 1.1 * measure_bytes_read(10_000)


def test_sparse_months_share_a_partition_and_hot_month_is_split_into_files(spark):
    day_expr = "CASE WHEN id < 900 THEN DATE '2020-06-30' WHEN id < 999 THEN add_months(DATE '0001-01-31', int(id % 3)) END"
    df = spark.range(1000).selectExpr("id", f"{day_expr} AS day")
    store = Store(spark)
    layout = Layout(("id",), "day", shared_rows=70, file_rows=100)
    with store.new_version() as draft:
        layout.write(draft, "t", df)
    partition_names = [folder.rpartition("=")[2] for folder in store.folders("t")]
    assert partition_names == [
        "0000-01_0001-02",
        "0001-03_0001-03_thin",
        "2020-06_2020-06",
    ]
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(df)
    month_dfs = [
        layout.read_months(store, "t", [parse_month(month)], "")
        for month in ("0001-02", "2020-06", "2020-07")
    ]
    assert [month_df.count() for month_df in month_dfs] == [33, 900, 0]
    assert len(month_dfs[1].inputFiles()) >= 9


def test_compaction_merges_only_months_with_appended_data(spark):
    store = Store(spark)
    layout = Layout(("id",), "day", shared_rows=0)
    for num_months in (3, 1):
        with store.new_version() as draft:
            df = spark.range(num_months).selectExpr(
                "id", "make_date(2020, int(id) + 1, 1) AS day"
            )
            layout.write(draft, "t", df, append=True)
    assert collect_sorted_rows(compact_tables(spark, store.path)) == [("t", 4, 3)]
    compacted = Store(spark, store.path)
    assert compacted.folders("t")[:2] == store.folders("t")[1:3]
    assert collect_sorted_rows(compacted.read("t")) == collect_sorted_rows(
        store.read("t")
    )


def test_single_listing_update_rewrites_one_file(spark, tmp_path, warehouse):
    listings = [
        {"url": url, "title": f"New {url}", "reldate": "1/2/2020"}
        for url in ("u555", "fresh")
    ]
    films_df = load_movie(
        spark, write_tables(tmp_path / "delivery", metaclean_raw=listings), warehouse
    )
    expected = {n: (n, f"u{n}", f"Film {n}", DAY, "unchanged") for n in FILMS}
    expected |= {555: (555, "u555", "New u555", DAY, "updated")}
    assert collect_sorted_rows(films_df.where("url != 'fresh'")) == list(
        expected.values()
    )
    assert count_rows_written(warehouse, "movie") == len(FILMS) // 10 + 1


def test_change_film_id_rewrites_only_affected_files_and_quarantines_orphans(
    spark, warehouse
):
    assert collect_sorted_rows(change_film_id(spark, warehouse, 555, 7000)) == [
        (555, 7000)
    ]
    store = Store(spark, warehouse)
    id_mapping = {n: 7000 if n == 555 else n for n in FILMS}
    assert collect_sorted_rows(
        store.read("user_reviews"), "review_id", "movie_id"
    ) == list(id_mapping.items())
    assert collect_sorted_rows(
        store.read("performance"), "production_budget", "movie_id"
    ) == list(id_mapping.items())
    assert collect_sorted_rows(
        store.read("performance_orphans"), "production_budget"
    ) == [(7000,)]
    rows_written = [
        count_rows_written(warehouse, table)
        for table in ("movie", "distribution", "user_reviews", "expert_reviews")
    ]
    assert rows_written == [200, 200, 200, 0]


def test_single_correction_rewrites_one_file(spark, tmp_path, warehouse):
    staged_tables = {
        "userreviews_raw": [("u555", "9", "ann", "1/2/2020")],
        "expertreviews_raw": [],
        "sales_raw": [],
    }
    apply_corrections(
        spark, write_tables(tmp_path / "delivery", **staged_tables), warehouse
    )
    expected = [(n, n, "ann", DAY, 9 if n == 555 else 5) for n in FILMS]
    assert collect_sorted_rows(Store(spark, warehouse).read("user_reviews")) == expected
    assert [
        count_rows_written(warehouse, table)
        for table in ("user_reviews", "performance")
    ] == [200, 0]


def test_purge_reads_and_rewrites_only_files_with_undated_sales(spark, tmp_path):
    reports = [
        {"title": f"{n}", "date_normalized": None if n == 555 else "1/2/2020"}
        for n in FILMS
    ]
    staging = write_parts(tmp_path / "in", 10, sales_raw=reports)
    output = str(tmp_path / "out")
    assert (
        measure_counter_delta(
            spark, "recordsRead", lambda: purge_undated_sales(spark, staging, output)
        )
        <= 3 * 200
    )
    assert count_rows_written(output, "sales_raw") == 199
    assert collect_sorted_rows(
        Store(spark, output).read("sales_raw"), "title"
    ) == sort_rows((f"{n}",) for n in FILMS if n != 555)


def test_bucketed_release_study_matches_unbucketed(spark, sample):
    assert_result(
        release_study_bucketed(spark, sample),
        release_study(spark, sample).toArrow().to_pylist(),
    )
