"""Check that small incremental loads into a large warehouse give the same results without shuffling it."""

import pyarrow.parquet as pq
import pytest

from boxreel.plans.studies.scores import refresh_window_scores
from boxreel.plans.warehouse import load
from boxreel.runtime import is_broadcastable
from boxreel.sources.store import Store
from boxreel.streaming import loads, statistics
from boxreel.streaming.pace import Pace
from tests.awkward import make_edge_case_tables
from tests.support import arrow_table, configured, write_tables

EXTRA_FILMS = range(10_000, 50_000)


@pytest.fixture
def folder(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["movie"] += [
        (i, f"extra/{i}", f"Extra {i}", "2008-02-10") for i in EXTRA_FILMS
    ]
    tables["user_reviews"] += [
        (i, i, f"user {i}", "2008-02-20", 5) for i in EXTRA_FILMS
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        store = Store(spark, write_tables(tmp_path, **tables))
        assert is_broadcastable(store.read("userreviews_raw")) and not is_broadcastable(
            store.read("movie").select("movie_id")
        )
        yield store.path


def get_shuffle_bytes(spark) -> int:
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()


def test_movie_upsert_runs_full_conflict_check_only_on_first_batch(spark, folder):
    def measure_shuffle_bytes(num_batches: int) -> int:
        bytes_before = get_shuffle_bytes(spark)
        loads.stream_upsert_movie(spark, folder, pace=Pace(backlog_batches=num_batches))
        return get_shuffle_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(3) - measure_shuffle_bytes(1) < len(EXTRA_FILMS)


def test_large_load_shuffle_size_is_stable_when_warehouse_grows_tenfold(
    spark, tmp_path
):
    incoming_rows = [("u", "5", f"user {i}", "20/2/2008") for i in range(-3000, 3000)]

    def measure_shuffle_bytes(num_existing: int) -> int:
        reviews = [(i, 1, f"user {i}", "2008-02-20", 5) for i in range(num_existing)]
        tables = {
            "movie": [(1, "u", "T", "2008-02-10")],
            "user_reviews": reviews,
            "userreviews_raw": incoming_rows,
        }
        store = Store(spark, write_tables(tmp_path / str(num_existing), **tables))
        bytes_before = get_shuffle_bytes(spark)
        assert not is_broadcastable(store.read("userreviews_raw"))
        result_df = load.load_user_reviews(spark, store.path)
        shuffle_bytes = get_shuffle_bytes(spark) - bytes_before
        assert {row.reviewer for row in result_df.where("is_new").collect()} == {
            row[2] for row in incoming_rows[:3000]
        }
        return shuffle_bytes

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert measure_shuffle_bytes(200_000) < 1.1 * measure_shuffle_bytes(20_000)


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            loads.stream_upsert_movie,
            "metaclean_raw",
            lambda i: dict(url=f"u{i}", title=f"{i}", reldate="1/2/2008"),
        ),
        (
            loads.stream_reviews_await_film,
            "expertreviews_raw",
            lambda i: (f"u{i}", "K", None, "5", "k", "1/2/2008"),
        ),
        (
            statistics.stream_weekly_review_volume,
            "userreviews_raw",
            lambda i: (f"u{i}", "5", "ann", "1/2/2008"),
        ),
        (
            statistics.stream_window_scores,
            "user_reviews",
            lambda i: (i, i, "ann", "2008-02-20", 5),
        ),
        (statistics.stream_budget_tests, "performance", lambda i: (i, 1, 2, 3)),
    ],
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, folder, tmp_path, job, table, row
):
    write_tables(tmp_path, **{table: [row(i) for i in EXTRA_FILMS[1:5000]]})
    job(spark, folder, str(tmp_path / "out"), Pace(backlog_batches=1))
    existing_files = set((tmp_path / "out").rglob("*.parquet"))
    with Store(spark, folder).new_version() as draft:
        draft.write(
            table,
            spark.createDataFrame(arrow_table(table, [row(EXTRA_FILMS[0])])),
            append=True,
        )
    job(spark, folder, str(tmp_path / "out"))
    new_files = set((tmp_path / "out").rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) < 20
