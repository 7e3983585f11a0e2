"""Tests for correcting stored values and reprocessing rows that matched no film."""

from datetime import date

import pytest

from boxreel.plans.warehouse import corrections
from boxreel.plans.warehouse.corrections import AUDIT_LOG, DISPUTES, apply_corrections
from boxreel.plans.warehouse.orphans import recover_orphan_rows, replay_quarantine
from boxreel.sources.store import Store
from tests.support import arrow_table, collect_sorted_rows, write_tables

DAY = date(2020, 2, 1)


def make_sales_report(title: str, day: str = "01/02/2020", **metrics: str) -> dict:
    return {"title": title, "date_normalized": day, **metrics}


def test_corrections_are_resolved_per_cell_and_audited_once(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path,
        movie=[(1, "u", "One", DAY)],
        performance=[(1, 10, None, 30)],
        distribution=[(1, 30, 4, 5)],
        user_reviews=[(7, 1, "ann", DAY, 5), (8, 1, "bo", DAY, 5)],
        expert_reviews=[],
        sales_raw=[
            make_sales_report(
                "One",
                production_budget="10",
                worldwide_box_office="$0",
                theatre_count="6.4",
            ),
            make_sales_report(
                "One",
                production_budget="11",
                opening_weekend="1.2.3",
                theatre_count="6",
            ),
        ],
        userreviews_raw=[
            ("u", "-1", "ann", "1/2/2020"),
            ("u", "", "bo", "1/2/2020"),
            ("u", "3", "new", "1/2/2020"),
        ],
        expertreviews_raw=[],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "union_labelled", lambda *_: 1 / 0)
        apply_corrections(spark, folder, folder)
    assert Store(spark, folder).version == 0

    for _ in range(2):
        assert collect_sorted_rows(apply_corrections(spark, folder, folder)) == [
            ("distribution", 1, 1, "theatre_count", "corrected", 4, 6, 1),
            ("performance", 1, 1, "production_budget", "disputed", 10, 10, 2),
            ("performance", 1, 1, "worldwide_box_office", "filled", None, 0, 1),
            ("user_reviews", 7, 1, "idvscore", "corrected", 5, -1, 1),
        ]
    store = Store(spark, folder)
    assert collect_sorted_rows(store.read("performance")) == [(1, 10, 0, 30)]
    assert collect_sorted_rows(store.read("user_reviews")) == [
        (7, 1, "ann", DAY, -1),
        (8, 1, "bo", DAY, 5),
    ]
    assert collect_sorted_rows(store.read(AUDIT_LOG), "new_value", "version") == [
        (-1, 1),
        (0, 1),
        (6, 1),
    ]
    assert collect_sorted_rows(store.read(DISPUTES), "delivered_value") == [
        (10,),
        (11,),
    ]


def test_loads_uniquely_matched_orphans_and_quarantines_the_rest(spark, tmp_path):
    films = [
        (1, "u/one", "Amélie", DAY),
        (2, "u/Two", "Twin", DAY),
        (3, "u/two/", "Twins", DAY),
        (4, "/?", "...", DAY),
    ]
    reviews = [
        (" U/One//?a=b ", "3", "ann"),
        ("u/ONE", "2", "ann"),
        ("u/one/", "1", "bo"),
        ("u/one", "9", "bo"),
    ]
    reviews += [
        ("u/two", "5", "cy"),
        ("?", "5", "cy"),
        ("U/later", "6", "cy"),
        ("U/one", "5", None),
    ]
    folder = write_tables(
        tmp_path,
        movie=films,
        sales_raw=[
            make_sales_report("AMELIE!", "15/2/2020", theatre_count="8"),
            make_sales_report("Amelie", "16/02/2020"),
            make_sales_report("twin"),
        ],
        userreviews_raw=[(*review, "1/2/2020") for review in reviews],
        expertreviews_raw=[],
    )
    expected_recovered = [
        ("distribution", 1, None, None, [None, 8, None]),
        ("user_reviews", 1, "ann", DAY, [2]),
    ]
    assert (
        collect_sorted_rows(recover_orphan_rows(spark, folder, folder))
        == expected_recovered
    )
    store = Store(spark, folder)
    assert collect_sorted_rows(store.read("user_reviews"), "reviewer", "idvscore") == [
        ("ann", 2),
        ("bo", 9),
    ]
    assert collect_sorted_rows(store.read("distribution_resolutions")) == [
        ("AMELIE!", date(2020, 2, 15), 1)
    ]
    expected_quarantined = [
        ("?", "unmatched"),
        ("U/later", "unmatched"),
        ("U/one", "missing_key"),
        ("u/two", "ambiguous"),
    ]
    assert (
        collect_sorted_rows(store.read("user_reviews_quarantine"), "url", "reason")
        == expected_quarantined
    )
    expected_quarantined = [
        ("AMELIE!", "bad_date"),
        ("Amelie", "unmatched"),
        ("twin", "ambiguous"),
    ]
    assert (
        collect_sorted_rows(store.read("performance_quarantine"), "title", "reason")
        == expected_quarantined
    )

    with store.new_version() as draft:
        draft.write(
            "movie",
            spark.createDataFrame(arrow_table("movie", [(5, "u/later", "Later", DAY)])),
            append=True,
        )
    assert collect_sorted_rows(replay_quarantine(spark, folder)) == [
        ("user_reviews", 5, "cy", DAY, [6])
    ]
    assert (
        Store(spark, folder).read("user_reviews").select("review_id").distinct().count()
        == 3
    )


def test_replaying_external_quarantine_is_idempotent(spark, tmp_path):
    warehouse_path = write_tables(tmp_path / "warehouse", movie=[(1, "u", "One", DAY)])
    staged_df = spark.createDataFrame(
        arrow_table("userreviews_raw", [("U/", "4", "ann", "1/2/2020")])
    )
    for expected_inserts in (1, 0):
        quarantine_tables = {
            "user_reviews_quarantine": staged_df.selectExpr(
                "*", "'unknown_film' AS reason"
            )
        }
        quarantine_path = (
            Store(spark, tmp_path / "held").publish(quarantine_tables).path
        )
        assert (
            replay_quarantine(spark, warehouse_path, quarantine_path).count()
            == expected_inserts
        )
        assert Store(spark, quarantine_path).read("user_reviews_quarantine").isEmpty()
    assert collect_sorted_rows(
        Store(spark, warehouse_path).read("user_reviews_resolutions")
    ) == [("U/", 1)]
