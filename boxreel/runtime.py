"""Scratch tables, size checks and concurrent actions, shared by all jobs."""

import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxreel.filesystem import TempDirectory, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_application_lock = threading.Lock()
_scoped_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    shared_dir = _shared_folder(spark)
    with _application_lock:
        if (app_id, shared_dir) not in _application_folders:
            temp_dir = TempDirectory(spark, shared_dir, "boxreel")
            temp_dir.discard_on_exit()
            _application_folders[app_id, shared_dir] = str(temp_dir)
        return _application_folders[app_id, shared_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, cleaned up when the application or enclosing scratch scope ends."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in streaming jobs."""
    temp_dir = TempDirectory(spark, _get_application_folder(spark), "scope")
    token = _scoped_folder.set(str(temp_dir))
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        temp_dir.discard()


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_rows: int | None = None,
) -> None:
    """Write Parquet to a new path. No ``_SUCCESS`` marker is needed, as nothing references it until this returns."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    (writer.option("maxRecordsPerFile", file_rows) if file_rows else writer).parquet(
        path, partitionBy=partition_by
    )


def _read_back_parquet(path: str, rows: DataFrame) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    return _read_back_parquet(new_scratch_path(rows.sparkSession, "table"), rows)


def write_and_measure(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``write_fn`` on ``rows`` and return its result with the SQL aggregates observed in the same pass."""
    observation = Observation()
    metric_columns = [
        F.expr(f"{expression} AS {name}") for name, expression in metrics.items()
    ]
    return write_fn(rows.observe(observation, *metric_columns)), observation.get


def materialize_and_measure(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the given SQL aggregates in the same pass."""
    return write_and_measure(materialize, rows, **metrics)


class IterationCheckpointer:
    """Manages checkpoints for an iterative algorithm in which each iteration reads only the previous result."""

    def __init__(self):
        self._newest: TempDirectory | None = None

    def store(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and evaluate ``metrics``, then delete the previous checkpoint."""
        spark = rows.sparkSession
        previous_checkpoint = self._newest
        self._newest = TempDirectory(
            spark, _scoped_folder.get() or _get_application_folder(spark), "pass"
        )
        result = write_and_measure(
            partial(_read_back_parquet, str(self._newest)), rows, **metrics
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        return result


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold > 0
        and int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few Python rows, such as model labels or coefficients."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]
