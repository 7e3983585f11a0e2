"""Tests for warehouse load outputs, idempotency, failure recovery and strict validation."""

from datetime import date

import pytest

from boxreel.operators.constraints import ConstraintViolation
from boxreel.plans.housekeeping import compact_tables, list_outputs
from boxreel.plans.studies.scores import (
    USER_SCORE_TABLE,
    refresh_window_scores,
    user_window_scores,
)
from boxreel.plans.warehouse import children, load
from boxreel.plans.warehouse.films import LoadValidationError
from boxreel.plans.warehouse.maintenance import (
    change_film_ids,
    purge_undated_sales,
    repair_expert_reviews,
    restrict_delete,
)
from boxreel.plans.warehouse.natural_keys import (
    load_natural_key_warehouse,
    migrate_natural_key_warehouse,
)
from boxreel.runtime import create_small_table
from boxreel.schemas import CHILD_TABLES, WAREHOUSE_TABLES
from boxreel.sources.store import Store
from tests.awkward import BIG_ID, make_edge_case_tables
from tests.support import collect_sorted_rows, write_tables

FILM = (1, "u/1", "One", "2020-02-01")
LISTING = {"url": "u/2", "title": "Two", "reldate": "01/02/2020"}
SALES_REPORT = {"title": "One", "date_normalized": "01/02/2020"}


@pytest.fixture
def folder(tmp_path) -> str:
    """Create a directory of delivery and warehouse tables that a test can safely modify."""
    return write_tables(tmp_path, **make_edge_case_tables())


def collect_warehouse_rows(spark, warehouse_dir: str) -> dict[str, list]:
    return {
        table.name: collect_sorted_rows(Store(spark, warehouse_dir).read(table.name))
        for table in WAREHOUSE_TABLES
    }


def test_movie_load_preserves_ids_and_records_quarantine_reasons(spark, folder):
    existing_ids = dict(
        collect_sorted_rows(Store(spark, folder).read("movie"), "url", "movie_id")
    )
    loaded_ids = dict(
        collect_sorted_rows(load.load_movie(spark, folder, folder), "url", "movie_id")
    )
    assert loaded_ids.items() > existing_ids.items() and len(
        set(loaded_ids.values())
    ) == len(loaded_ids)
    assert (
        min(loaded_ids[url] for url in loaded_ids.keys() - existing_ids.keys()) > BIG_ID
    )
    reasons = dict(
        collect_sorted_rows(
            Store(spark, folder).read("movie_quarantine"), "url", "reason"
        )
    )
    assert [
        reasons[url] for url in ("u/split", "u/usurper", "u/untitled", "u/undated-3")
    ] == [
        "url_conflict",
        "title_date_conflict",
        "missing_key",
        "bad_date",
    ]
    assert (
        dict(
            collect_sorted_rows(
                load.load_movie(spark, folder, folder), "url", "movie_id"
            )
        ).items()
        >= loaded_ids.items()
    )


@pytest.mark.parametrize(
    "child", children.CHILD_LOADS, ids=lambda child: child.table.name
)
def test_child_table_load_is_idempotent(spark, folder, child):
    job = getattr(load, f"load_{child.table.name}")
    first_df = job(spark, folder, folder)
    second_df = job(spark, folder, folder)
    assert (
        not first_df.where("is_new").isEmpty() and second_df.where("is_new").isEmpty()
    )
    assert (
        collect_sorted_rows(first_df.drop("is_new"))
        == collect_sorted_rows(second_df.drop("is_new"))
        == collect_warehouse_rows(spark, folder)[child.table.name]
    )
    if child.id_column:
        sorted_by_id = collect_sorted_rows(first_df, child.id_column, "is_new")
        assert len(dict(sorted_by_id)) == len(sorted_by_id) and sorted_by_id == sorted(
            sorted_by_id, key=lambda row: row[1]
        )


def test_review_counts_reconcile_with_staging(spark, folder):
    inserted_count = (
        load.load_user_reviews(spark, folder, folder).where("is_new").count()
    )
    store = Store(spark, folder)
    skipped_count = sum(
        n for (n,) in collect_sorted_rows(store.read("user_reviews_skipped"), "n_rows")
    )
    assert (
        inserted_count + skipped_count + store.read("user_reviews_quarantine").count()
        == store.read("userreviews_raw").count()
    )
    unparseable_scores = collect_sorted_rows(
        store.read("user_reviews_unreadable"), "idvscore"
    )
    assert unparseable_scores == [("2147483648",), ("7.0",), ("NULL",), ("x",), ("٣",)]


@pytest.mark.parametrize(
    ("job", "table", "harmless", "faulty"),
    [
        (
            load.load_movie,
            "metaclean_raw",
            [LISTING, LISTING, {"url": "u/3"}],
            {**LISTING, "title": "Other"},
        ),
        (
            load.load_movie,
            "metaclean_raw",
            [{**LISTING, "reldate": ""}],
            {**LISTING, "reldate": "soon"},
        ),
        (
            load.load_performance,
            "sales_raw",
            [{**SALES_REPORT, "date_normalized": "1/2/2020"}],
            {**SALES_REPORT, "production_budget": "1.2.3"},
        ),
        (
            load.load_distribution,
            "sales_raw",
            [{**SALES_REPORT, "theatre_count": "N/A"}],
            {**SALES_REPORT, "theatre_count": "-"},
        ),
        (
            load.load_user_reviews,
            "userreviews_raw",
            [("u/1", " ", "ann", "1/2/2020")],
            ("u/1", "7.0", "bo", "1/2/2020"),
        ),
    ],
)
def test_strict_load_raises_on_invalid_rows_without_writing(
    spark, tmp_path, job, table, harmless, faulty
):
    warehouse_dir = write_tables(tmp_path / "warehouse", movie=[FILM])
    with pytest.raises(LoadValidationError):
        job(
            spark,
            write_tables(tmp_path / "faulty", **{table: [*harmless, faulty]}),
            warehouse_dir,
            strict=True,
        )
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == [
        "movie.parquet"
    ]
    job(
        spark,
        write_tables(tmp_path / "harmless", **{table: harmless}),
        warehouse_dir,
        strict=True,
    )


def test_warehouse_load_is_atomic_and_idempotent(spark, folder, monkeypatch):
    def fail_on_expert_reviews(table, *args, **kwargs):
        if table.name == "expert_reviews":
            raise ConstraintViolation("made up for the test")

    before = collect_warehouse_rows(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(ConstraintViolation):
        patch.setattr(children, "enforce", fail_on_expert_reviews)
        load.load_warehouse(spark, folder, folder)
    assert collect_warehouse_rows(spark, folder) == before

    summary = collect_sorted_rows(load.load_warehouse(spark, folder, folder))
    loaded_rows = collect_warehouse_rows(spark, folder)
    assert all(len(loaded_rows[name]) > len(before[name]) for name in before)
    noop_summary = [
        (name, rows_after, 0, 0, rows_after, *totals)
        for name, _, _, _, rows_after, *totals in summary
    ]
    assert (
        collect_sorted_rows(load.load_warehouse(spark, folder, folder)) == noop_summary
    )
    assert collect_warehouse_rows(spark, folder) == loaded_rows


def test_loads_overwritten_delivery_with_same_file_size(spark, tmp_path):
    warehouse = Store(
        spark, write_tables(tmp_path / "warehouse", movie=[(1, "u", "T", "2020-02-01")])
    )
    part_file = tmp_path / "userreviews_raw.parquet" / "userreviews_raw.parquet"
    file_sizes = set()
    for reviewer in ("ann", "bob"):
        write_tables(
            part_file.parent, userreviews_raw=[("u", "5", reviewer, "2/2/2020")]
        )
        file_sizes.add(part_file.stat().st_size)
        load.load_delivery(
            Store(spark, tmp_path),
            warehouse,
            [children.USER_REVIEW_LOAD],
            with_listings=False,
        )
    assert len(file_sizes) == 1
    assert collect_sorted_rows(
        warehouse.read("user_reviews"), "review_id", "reviewer"
    ) == [(1, "ann"), (2, "bob")]


def test_incremental_score_refresh_matches_full_recompute(spark, folder):
    assert not refresh_window_scores(spark, folder, folder).isEmpty()
    assert refresh_window_scores(spark, folder, folder).isEmpty()
    recomputed_df = user_window_scores(spark, folder)
    assert collect_sorted_rows(
        Store(spark, folder).read(USER_SCORE_TABLE), *recomputed_df.columns
    ) == collect_sorted_rows(recomputed_df)


def test_id_swap_cascades_to_child_tables(spark, folder):
    def collect_reviews_by_url(store: Store) -> list:
        return collect_sorted_rows(
            store.read("user_reviews")
            .join(store.read("movie"), "movie_id")
            .drop("movie_id")
        )

    store = Store(spark, folder)
    before = collect_reviews_by_url(store)
    change_film_ids(
        store,
        store,
        create_small_table(spark, [(3, 6), (6, 3)], "old_id int, new_id int"),
    )
    first_films = store.read("movie").where("movie_id IN (3, 6, 9)")
    assert collect_sorted_rows(first_films, "movie_id", "url") == [
        (3, "u/2"),
        (6, "u/1"),
        (9, "u/3"),
    ]
    assert collect_reviews_by_url(store) == before
    assert collect_sorted_rows(store.read("performance_orphans"), "movie_id") == [
        (999,)
    ]


@pytest.mark.parametrize(
    "mapping", [[(3, 6)], [(3, 1000), (3, 1001)]], ids=["taken id", "two new ids"]
)
def test_conflicting_id_mapping_raises_without_writing(spark, folder, mapping):
    store = Store(spark, folder)
    with pytest.raises(ConstraintViolation):
        change_film_ids(
            store, store, create_small_table(spark, mapping, "old_id int, new_id int")
        )
    assert Store(spark, folder).version == 0


def test_restrict_delete_removes_only_unreferenced_films(spark, folder):
    before = set(collect_warehouse_rows(spark, folder)["movie"])
    delete_results = restrict_delete(spark, folder, folder)
    assert before - set(collect_warehouse_rows(spark, folder)["movie"]) == {
        (-5, "u/lonely", "Lonely", date(2003, 3, 3))
    }
    assert (
        Store(spark, folder).read("blocked_films").count() == delete_results.count() - 1
    )


def test_purge_is_idempotent(spark, folder):
    assert purge_undated_sales(spark, folder, folder).where("removed").count() == 4
    assert purge_undated_sales(spark, folder, folder).where("removed").isEmpty()


def test_repair_assigns_sequential_ids_and_reports_filled_scores(spark, folder):
    ids = collect_sorted_rows(repair_expert_reviews(spark, folder, folder), "id")
    assert ids == [(i + 1,) for i in range(len(ids))]
    assert collect_sorted_rows(Store(spark, folder).read("filled_score_counts")) == [
        (1, 4)
    ]


def test_migration_preserves_film_references(spark, awkward, tmp_path):
    load_natural_key_warehouse(spark, awkward, str(tmp_path / "old"))
    migrate_natural_key_warehouse(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    source = Store(spark, tmp_path / "old")
    target = Store(spark, tmp_path / "new")
    for table in CHILD_TABLES:
        source_df = source.read(table.name)
        migrated_df = (
            target.read(table.name)
            .join(target.read("movie"), "movie_id")
            .select(source_df.columns)
        )
        assert (
            collect_sorted_rows(
                migrated_df.union(target.read(f"{table.name}_quarantine"))
            )
            == collect_sorted_rows(source_df)
            != []
        )
    assert collect_sorted_rows(target.read("user_reviews_quarantine"), "url") == [
        ("u/undated-0",)
    ]


def test_compaction_preserves_all_rows(spark, folder):
    load.load_user_reviews(spark, folder, folder)
    before = collect_warehouse_rows(spark, folder)
    assert ("user_reviews", 2, 1) in collect_sorted_rows(compact_tables(spark, folder))
    assert collect_warehouse_rows(spark, folder) == before


def test_replaced_versions_are_listed_as_retired(spark, tmp_path):
    store = (
        Store(spark, tmp_path)
        .publish({"a": spark.range(1)})
        .publish({"b": spark.range(1)})
    )
    (original_dir,) = store.folders("a")
    store.publish({"a": spark.range(2)})
    assert collect_sorted_rows(list_outputs(spark, str(tmp_path))) == [
        ("retired", None, original_dir.removesuffix("/a")),
        ("table", "a", *store.folders("a")),
        ("table", "b", *store.folders("b")),
    ]


def test_dry_run_does_not_modify_warehouse(spark, folder, tmp_path):
    files_before = set(tmp_path.rglob("*"))
    assert not load.load_performance(spark, folder).where("is_new").isEmpty()
    assert set(tmp_path.rglob("*")) == files_before
