"""Shared infrastructure for streaming jobs: table sources and an exactly-once sink.

Rows arrive in two ways. Files in an unversioned ``<name>.parquet`` directory are read with Spark's
file source. Data committed by jobs is discovered by streaming the store's manifests: each added file is
processed once, and the offset is committed with the micro-batch. Compacted files do not count as new input.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxreel.filesystem import StoragePath, fingerprint_files, escape_glob
from boxreel.functions.frames import union_all
from boxreel.functions.sql import literal
from boxreel.runtime import run_in_parallel, scratch_scope
from boxreel.schemas import FEEDS, LAYOUTS, WAREHOUSE_TABLES
from boxreel.sources.files import FileBatch, Landing
from boxreel.sources.layout import compact
from boxreel.sources.store import MANIFEST_GLOB, Transaction, Store
from boxreel.streaming.arrivals import LandingInventory
from boxreel.streaming.pace import Pace

# Each micro-batch adds a directory to some tables; above this limit, the smaller ones are compacted.
_MAX_PARTS = 32
_DECLARED_COLUMNS = {feed.table: feed.ddl for feed in FEEDS} | {
    table.name: table.ddl for table in WAREHOUSE_TABLES
}

# The transform to apply to each streamed table. A micro-batch is the union of the results.
Transforms = Mapping[str, Callable[[DataFrame], DataFrame]]
BatchHandler = Callable[[DataFrame, Transaction], None]


class SourceReplaced(RuntimeError):
    """Raised when a table is overwritten after a stream has read from it, so new rows cannot be identified."""

    def __init__(self, table: str):
        super().__init__(
            f"The table '{table}' was replaced under its stream. Start again with a new output folder."
        )


class StreamJob:
    """A streaming job from the ``source`` directory to the ``output`` store, which also holds its checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        output: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self.name = name
        self.pace = pace
        self.source = Store(spark, source)
        self.output = Store(spark, output)
        self.state_folder = f"{self.output.path}/streams/{name}"
        self._writing = threading.Lock()

    def prepare(
        self,
        streamed: Sequence[str] = (),
        copied: Sequence[str] = (),
        created: Mapping[str, str] | None = None,
    ) -> None:
        """Initialize the output on the first run: ``copied`` tables come from the source, ``created`` ones start empty.

        A single-file ``streamed`` table is split into several files, which are reused on restart.
        """
        fingerprints = {
            name: fingerprint_files(self.spark, [self._plain(name)])
            for name in streamed
            if self._is_one_file(name)
        }
        for name, digest in fingerprints.items():
            if self.output.notes.get(f"{name}_replay", digest) != digest:
                raise SourceReplaced(name)
        to_split = [
            name
            for name in fingerprints
            if f"{name}_replay" not in self.output.file_folders
        ]
        to_copy = [name for name in copied if not self.output.has(name)]
        to_create = {
            name: columns
            for name, columns in (created or {}).items()
            if not self.output.has(name)
        }
        if to_split or to_copy or to_create:
            with self.output.new_version() as txn:
                tasks = [
                    partial(self._cut, txn, name, fingerprints[name])
                    for name in to_split
                ]
                tasks += [partial(self._copy, txn, name) for name in to_copy]
                tasks += [
                    partial(txn.create_empty, name, columns)
                    for name, columns in to_create.items()
                ]
                run_in_parallel(self.spark, tasks)

    def take_files(
        self, landing: Landing, handler: Callable[[FileBatch, Transaction], None]
    ) -> Store:
        """Commit one output version per batch of landed files, and return the output store when the query ends."""
        inventory = LandingInventory(
            landing, f"{self.state_folder}/inventory", self.pace
        )
        batch_fn = partial(
            self._apply_once,
            lambda batch_df, txn: handler(inventory.delivery(batch_df), txn),
            {},
        )
        query = self._start(inventory.stream(), "checkpoint", batch_fn)
        try:
            while query.awaitTermination(self._seconds_between_looks()) is False:
                with scratch_scope(self.spark):
                    inventory.enter_new_files()
        finally:
            query.stop()
        return self.output

    def follow(self, transforms: Transforms, handler: BatchHandler) -> Store:
        """Stream existing and new source rows, committing one version per micro-batch, and return the output store."""
        if not (self.pace.interval or any(map(self.source.has, transforms))):
            raise FileNotFoundError(
                f"There is no table {' or '.join(transforms)} in {self.source.path}."
            )
        start_fns = (
            [partial(self._follow_manifests, transforms, handler)]
            if self.source.version or self.pace.interval
            else []
        )
        unversioned_tables = [
            name for name in transforms if self._position(self.source, name)[0] is None
        ]
        unversioned_tables = [
            name
            for name in unversioned_tables
            if StoragePath(self.spark, self._plain(name)).exists()
        ]
        if unversioned_tables:
            start_fns.insert(
                0, partial(self._follow_files, unversioned_tables, transforms, handler)
            )
        if not self.pace.interval:
            for start_query in start_fns:
                start_query().awaitTermination()
            return self.output
        queries = [start_query() for start_query in start_fns]
        try:
            while not any(query.awaitTermination(1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.output

    def _seconds_between_looks(self) -> int | None:
        if not self.pace.interval:
            return None
        timestamp_expr = (
            f"timestamp_seconds(0) + INTERVAL {literal(self.pace.interval)}"
        )
        return self.spark.sql(
            f"SELECT greatest(unix_seconds({timestamp_expr}), 1)"
        ).first()[0]

    def _start(
        self,
        stream: DataFrame,
        checkpoint: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(batch_fn).trigger(
            **self.pace.trigger()
        )
        return writer.start(checkpointLocation=f"{self.state_folder}/{checkpoint}")

    def _publish(
        self, handler: BatchHandler, batch_df: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        with self._writing, scratch_scope(self.spark), self.output.new_version() as txn:
            handler(batch_df, txn)
            txn.notes.update(progress)
            for name in txn.table_names:
                compact(txn, name, keep=_MAX_PARTS // 2, above=_MAX_PARTS)

    def _apply_once(
        self,
        handler: BatchHandler,
        origins: Mapping[str, None],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Apply a batch idempotently: its ID is committed with the tables, so a replay after a restart is skipped."""
        progress_key = f"stream {self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id > self.output.notes.get(progress_key, -1):
            self._publish(handler, batch_df, {progress_key: batch_id, **origins})

    def _plain(self, name: str) -> str:
        return f"{self.source.path}/{name}.parquet"

    def _is_one_file(self, name: str) -> bool:
        path = StoragePath(self.spark, self._plain(name))
        return (
            self.source.origin(name) is None and path.exists() and not path.is_folder()
        )

    def _copy(self, txn: Transaction, name: str) -> None:
        LAYOUTS[name].write(
            txn, name, self.source.read(name, if_absent=_DECLARED_COLUMNS[name])
        )

    def _cut(self, txn: Transaction, name: str, digest: str) -> None:
        df = self.spark.read.parquet(escape_glob(self._plain(name)))
        records_per_file = math.ceil(df.count() / self.pace.backlog_batches)
        df.write.option("maxRecordsPerFile", records_per_file).parquet(
            txn.new_file_folder(f"{name}_replay")
        )
        txn.notes[f"{name}_replay"] = digest

    def _file_stream(self, name: str, is_unversioned: bool) -> DataFrame:
        """Stream with the inferred schema, since older tables may lack columns; an empty directory uses the declared one.

        A checkpoint needs the same sources on every run, so a table without unversioned files reads a glob with no matches.
        """
        folder = self.output.file_folders.get(f"{name}_replay", self._plain(name))
        path = escape_glob(folder) + ("" if is_unversioned else "/{-}/-")
        schema = _DECLARED_COLUMNS[name]
        if is_unversioned and self.spark.read.schema(schema).parquet(path).inputFiles():
            schema = self.spark.read.parquet(path).schema
        options = self.pace.source_options(StoragePath(self.spark, folder).size())
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _follow_files(
        self,
        unversioned_tables: Sequence[str],
        transforms: Transforms,
        handler: BatchHandler,
    ) -> StreamingQuery:
        streams = run_in_parallel(
            self.spark,
            [
                partial(self._file_stream, name, name in unversioned_tables)
                for name in transforms
            ],
        )
        combined_df = union_all(
            (
                transform(stream)
                for transform, stream in zip(transforms.values(), streams)
            ),
            allow_missing=True,
        )
        origins = {f"{self.name} origin of {name}": None for name in unversioned_tables}
        return self._start(
            combined_df, "checkpoint", partial(self._apply_once, handler, origins)
        )

    def _position(self, source: Store, name: str) -> tuple[str | None, int, int]:
        """Return a table's origin and stream offset: the version reached and the number of its files processed."""
        if self.output.notes.get(
            f"{self.name} origin of {name}", source.origin(name)
        ) != source.origin(name):
            raise SourceReplaced(name)
        return source.origin(name), *self.output.notes.get(
            f"{self.name} place in {name}", (0, 0)
        )

    def _published_batches(
        self, source: Store, name: str
    ) -> Iterator[tuple[Sequence[str], dict[str, Any]]]:
        """Yield batches of a table's committed but unprocessed files, each with the progress metadata to commit."""
        origin, start_version, start_index = self._position(source, name)
        for version, folders in source.additions(name, since=start_version).items():
            files = sorted(
                self._read(source, name, map(escape_glob, folders)).inputFiles()
            )
            total_bytes = sum(
                StoragePath(self.spark, folder).size() for folder in folders
            )
            num_processed = start_index if version == start_version else 0
            for batch in batched(
                files[num_processed:],
                max(1, len(files) * self.pace.batch_bytes // (total_bytes or 1)),
            ):
                num_processed += len(batch)
                offset = (
                    (version, num_processed)
                    if num_processed < len(files)
                    else (version + 1, 0)
                )
                yield batch, {
                    f"{self.name} origin of {name}": origin,
                    f"{self.name} place in {name}": offset,
                }

    def _read(self, source: Store, name: str, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.load(
            list(paths), "parquet", source.schema(name) or _DECLARED_COLUMNS[name]
        )

    def _follow_manifests(
        self, transforms: Transforms, handler: BatchHandler
    ) -> StreamingQuery:
        def process_new_commits(_manifests: DataFrame, _batch_id: int) -> None:
            source = Store(self.spark, self.source.path)
            for table in transforms:
                for files, progress in self._published_batches(source, table):
                    paths = {table: [escape_glob(unquote(file)) for file in files]}
                    dfs = (
                        transform(self._read(source, name, paths.get(name, ())))
                        for name, transform in transforms.items()
                    )
                    self._publish(handler, union_all(dfs, allow_missing=True), progress)

        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return self._start(
            reader.text(f"{escape_glob(self.source.path)}/{MANIFEST_GLOB}"),
            "manifests",
            process_new_commits,
        )
