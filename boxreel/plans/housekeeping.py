"""Inspect and maintain job output folders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.runtime import run_in_parallel, create_small_table
from boxreel.sources.layout import compact
from boxreel.sources.store import Store


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the current version of a table in a folder."""
    return Store(spark, folder).read(table)


def list_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """List the paths of a folder's published tables, published files and unreferenced version folders."""
    store = Store(spark, folder)
    entries = [
        ("table", name, path)
        for name in store.table_names
        for path in store.folders(name) or [None]
    ]
    entries += [("files", name, path) for name, path in store.file_folders.items()]
    entries += [("retired", None, path) for path in store.retired_folders()]
    return create_small_table(spark, entries, "kind string, name string, path string")


def compact_tables(spark: SparkSession, folder: str, keep: int = 0) -> DataFrame:
    """Compact the folders created by appends in each table or month partition, skipping its ``keep`` largest."""
    store = Store(spark, folder)
    counts_before = {name: len(store.folders(name)) for name in store.table_names}
    with store.new_version() as draft:
        run_in_parallel(
            spark, [partial(compact, draft, name, keep) for name in counts_before]
        )
    folder_counts = [
        (name, count, len(store.folders(name))) for name, count in counts_before.items()
    ]
    return create_small_table(
        spark, folder_counts, "table_name string, folders_before int, folders_after int"
    )
