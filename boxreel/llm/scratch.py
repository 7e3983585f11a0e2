"""Materialize scratch tables and clean up their shuffle files to free disk space."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from boxreel.runtime import materialize, new_scratch_path
from boxreel.sources.buckets import read_bucketed, write_bucketed

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Per-session stack of previous config values, one per active write. The last write to finish restores the original.
_saved_settings: dict[SparkSession, list[str]] = {}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately.

    The files are never read again, but are about as large as the corpus and would otherwise remain
    until the next garbage collection.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def materialize_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like ``settle``, but write a bucketed table that can be grouped by ``key`` repeatedly without a shuffle."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "buckets")
    with _shuffle_cleanup(spark):
        write_bucketed(rows, path, key, n_buckets)
    return read_bucketed(spark, path, rows.schema, key, n_buckets)
