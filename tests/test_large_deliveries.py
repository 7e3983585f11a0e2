"""Tests that loads and studies on large tables shuffle only the required rows, and only once."""

import random
from datetime import date, timedelta

import pytest

from boxreel.operators.constraints import ConstraintViolation, Table, enforce
from boxreel.plans.studies.scores import user_window_scores
from boxreel.plans.warehouse.load import load_movie, load_user_reviews
from boxreel.sources.store import Store
from tests.support import measure_counter_delta, collect_sorted_rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

DAY = date(2020, 2, 1)
FILMS = [(n, f"u{n}", f"Film {n}", DAY) for n in range(100)]


def test_window_scores_shuffle_each_review_once(spark, tmp_path):
    reviews = [(n, n % 100, "ann", DAY + timedelta(n // 100), 5) for n in range(10_000)]
    folder = write_tables(tmp_path, movie=FILMS, user_reviews=reviews)
    actual = []
    shuffled_records = measure_counter_delta(
        spark,
        "shuffleRecordsWritten",
        lambda: actual.extend(collect_sorted_rows(user_window_scores(spark, folder))),
    )
    assert actual == [(n, 5.0, 25) for n in range(100)]
    assert shuffled_records < 1.2 * len(reviews)


def test_summaries_of_non_conflicting_listings_are_not_shuffled(spark, tmp_path):
    summaries = [random.Random(n).randbytes(5000).hex() for n in range(200)]
    listings = [
        dict(url=f"u{n or 1}", title=f"{n}", reldate="1/2/2020", summary=summaries[n])
        for n in range(200)
    ]
    folder = write_tables(
        tmp_path, movie=[], metaclean_raw=[*listings, dict(url="bare")]
    )
    assert (
        measure_counter_delta(
            spark, "shuffleBytesWritten", lambda: load_movie(spark, folder, folder)
        )
        < 500_000
    )
    rejected = collect_sorted_rows(
        Store(spark, folder).read("movie_quarantine"), "title", "summary", "reason"
    )
    assert rejected == [
        (None, None, "missing_key"),
        *((f"{n}", summaries[n], "url_conflict") for n in (0, 1)),
    ]


def test_reviews_of_unknown_films_are_quarantined_without_shuffle(spark, tmp_path):
    raw_reviews = [(f"u{n}", "5", "ann", "9/2/2020") for n in range(10_000)]
    folder = write_tables(
        tmp_path, movie=FILMS, user_reviews=[], userreviews_raw=raw_reviews
    )
    assert (
        measure_counter_delta(
            spark,
            "shuffleRecordsWritten",
            lambda: load_user_reviews(spark, folder, folder),
        )
        < 3000
    )
    loaded_df, quarantined_df = Store(spark, folder).read_all(
        "user_reviews", "user_reviews_quarantine"
    )
    assert collect_sorted_rows(loaded_df, "movie_id", "idvscore") == [
        (n, 5) for n in range(100)
    ]
    assert collect_sorted_rows(quarantined_df) == sorted(
        (*row, "unknown_film") for row in raw_reviews[100:]
    )


def test_long_keys_are_shuffled_only_for_duplicate_candidates(spark):
    table = Table("t", {"id": "bigint", "name": "string"}, ("id",), unique=(("name",),))
    name_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(n, '/', id % 2000), 512)), '') AS name"
    df = spark.range(2001).selectExpr("id", name_expr)
    assert (
        measure_counter_delta(
            spark, "shuffleBytesWritten", lambda: enforce(table, df.where("id < 2000"))
        )
        < 500_000
    )
    with pytest.raises(ConstraintViolation, match=r"t unique \(name\)"):
        enforce(table, df)
