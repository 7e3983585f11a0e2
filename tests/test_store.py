from pathlib import Path

import pytest

from boxreel.runtime import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
    create_small_table,
)
from boxreel.sources.store import Store
from tests.support import collect_sorted_rows, write_tables


def test_readers_see_only_published_versions(spark, tmp_path):
    store = Store(spark, tmp_path / "odd [name]").publish({"a": spark.range(1)})
    snapshot_df = store.read("a")
    with store.new_version() as draft:
        draft.write("a", spark.range(5, 6), append=True)
        draft.write("b", spark.range(2))
        assert collect_sorted_rows(draft.read("a")) == [(0,), (5,)]
        assert not Store(spark, store.path).has("b")
    assert collect_sorted_rows(Store(spark, store.path).read("a")) == [(0,), (5,)]
    assert collect_sorted_rows(store.publish({"a": spark.range(9, 10)}).read("a")) == [
        (9,)
    ]
    assert collect_sorted_rows(snapshot_df) == [(0,)]


def test_failed_version_rolls_back_without_orphan_files(spark, tmp_path):
    store = Store(spark, tmp_path).publish({"a": spark.range(1)})
    existing_files = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.new_version() as draft:
        draft.write("a", spark.range(7))
        raise ZeroDivisionError
    assert set(tmp_path.rglob("*")) == existing_files
    assert collect_sorted_rows(store.read("a")) == [(0,)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"a": spark.range(2)})
    assert collect_sorted_rows(Store(spark, tmp_path).read("a")) == [(0,)]


def test_append_to_unversioned_table_preserves_original_file(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, performance=[(1, 1, 1, 1)]))
    original_bytes = (tmp_path / "performance.parquet").read_bytes()
    fingerprint = store.fingerprint(["performance"])
    with store.new_version() as draft:
        draft.write("performance", store.read("performance"), append=True)
    assert store.read("performance").count() == 2
    assert (tmp_path / "performance.parquet").read_bytes() == original_bytes
    assert store.fingerprint(["performance"]) != fingerprint


def test_reading_missing_table_raises_unless_fallback_schema_is_given(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'movie'"):
        Store(spark, tmp_path).read("movie")
    assert Store(spark, tmp_path).read("movie", if_absent="id int").collect() == []


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        assert checkpoint_dir.rstrip("/") in new_scratch_path(spark, "probe")
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, [lambda: materialize(spark.range(3))])
        file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    store = Store(spark, tmp_path).publish(
        {"t": spark.range(5000).selectExpr("id", "xxhash64(id) AS n")}
    )
    (base_folder,) = store.folders("t")
    for changes in (
        [(1, 10), (2, None), (-1, 10)],
        [(1, 20), (3, None)],
        [(2, 30), (-1, None)],
    ):
        with store.new_version() as draft:
            draft.upsert(
                "t",
                create_small_table(spark, changes, "id int, n int"),
                ["id"],
                removed="n IS NULL",
            )
    for keep, expected_folder_count in ((9, 4), (1, 2), (0, 1)):
        with store.new_version() as draft:
            draft.compact("t", keep)
        assert len(store.folders("t")) == expected_folder_count and (
            base_folder in store.folders("t")
        ) == (keep > 0)
        assert collect_sorted_rows(store.read("t").where("id IN (-1, 1, 2, 3)")) == [
            (1, 20),
            (2, 30),
        ]
        assert store.read("t").count() == 4999


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3), n="count(*)")
    file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    second_df, metrics = checkpointer.store(first_df.where("id > 0"), n="count(*)")
    assert not file.exists() and metrics["n"] == second_df.count() == 2
