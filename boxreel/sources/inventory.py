"""List files recursively into a DataFrame and read their raw contents.

Spark's readers skip names starting with ``_`` or ``.``, decompress based on extension, and hold the full
listing on the driver. Here, tasks list directories and open files directly through PyArrow, so file
names are ordinary rows and get no special handling.

File systems that only Spark can access are listed in pages through the Hadoop client and read with
Spark's readers. Files whose names would trigger special handling are mounted under a safe ViewFS
alias. In both cases, executors read the files in place.
"""

import hashlib
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from boxreel.filesystem import StoragePath, TempDirectory, escape_glob
from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.operators.joins import join_skewed
from boxreel.runtime import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
    create_small_table,
)

# Matches the dot of a suffix that makes Spark skip a file or treat it as compressed.
SPECIAL_SUFFIX_PATTERN = (
    r"\.(?=(?i:_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$)"
)
CHUNK_BYTES = 4 << 20
LINES_PER_CHUNK = 5_000

_FOLDERS_PER_WALK = 64
_FILES_PER_PAGE = 10_000
_LEAST_TASK_BYTES = 256 << 10
_MOST_TASK_BYTES = 128 << 20
_BATCH_BYTES, _SEARCH_BYTES = 8 << 20, 64 << 10
_INVENTORY_SCHEMA = "path string, length bigint, modified bigint"
_INVENTORY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_SIZE_METRICS = {"size": "nvl(sum(length), 0)", "largest": "nvl(max(length), 0)"}


def decode_path(uri: str) -> str:
    """Return a SQL expression that decodes a percent-encoded path from Spark's file metadata."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


class _FileSystemCache:
    """Resolves Hadoop URIs to PyArrow file systems, caching one connection per scheme and authority."""

    def __init__(self):
        self._connected = {"file:": (fs.LocalFileSystem(), "")}

    def locate(self, address: str) -> tuple[fs.FileSystem, str]:
        fs_uri, path = re.fullmatch(r"(?s)([^:]+:(?://[^/]*)?)(.*)", address).groups()
        if fs_uri not in self._connected:
            self._connected[fs_uri] = fs.FileSystem.from_uri(
                re.sub(r"\As3[an]:", "s3:", fs_uri) + "/"
            )
        filesystem, base_path = self._connected[fs_uri]
        return filesystem, base_path.rstrip("/") + path


def is_pyarrow_accessible(place: StoragePath) -> bool:
    """Return whether the path exists and PyArrow can access it."""
    try:
        filesystem, path = _FileSystemCache().locate(str(place))
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def unpack_files(files: DataFrame, folder: StoragePath) -> None:
    """Write (name, content) rows as working files through PyArrow, avoiding Spark's per-file overhead.

    ``folder`` must satisfy ``is_pyarrow_accessible``. Each file is staged in a sibling directory and
    moved into place once complete, so task retries leave no partial or extra files.
    """
    staging_dir = TempDirectory(
        files.sparkSession, posixpath.dirname(str(folder)), "unfinished"
    )
    uris = str(folder), str(staging_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), (_, staging_root) = map(_FileSystemCache().locate, uris)
        for file in (file for batch in batches for file in batch.to_pylist()):
            temp_path = f"{staging_root}/{uuid.uuid4().hex}"
            target_path = f"{root}/{file['name']}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(file["content"])
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(temp_path, target_path)
        return iter(())

    staging_dir.make_folder()
    try:
        files.mapInArrow(write_partition, "nothing int").collect()
    finally:
        staging_dir.discard()


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List files under each path, visiting at most ``_FOLDERS_PER_WALK`` directories per path.

    Unvisited directories are emitted with a null length for other tasks to list.
    """
    fs_cache = _FileSystemCache()
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, root = fs_cache.locate(uri)
        pending, remaining_listings = [
            filesystem.get_file_info(root)
        ], _FOLDERS_PER_WALK
        while pending:
            entries = [pending.pop() for _ in pending[:_FILES_PER_PAGE]]
            rows = []
            for entry in entries:
                path = uri + entry.path[len(root) :]
                if entry.is_file:
                    rows.append(
                        {"path": path, "length": entry.size, "modified": entry.mtime_ns}
                    )
                elif entry.type == fs.FileType.Directory and remaining_listings:
                    pending += filesystem.get_file_info(
                        fs.FileSelector(entry.path, allow_not_found=True)
                    )
                    remaining_listings -= 1
                elif entry.type == fs.FileType.Directory:
                    rows.append({"path": path})
            yield pa.RecordBatch.from_pylist(rows, _INVENTORY_ARROW_SCHEMA)


def _read_content(file: pa.NativeFile, row: dict) -> bytes:
    return file.read(row["length"])


def _compute_digest(file: pa.NativeFile, row: dict) -> bytes:
    digest = hashlib.sha256()
    for start in range(0, row["length"], _BATCH_BYTES):
        digest.update(file.read(min(_BATCH_BYTES, row["length"] - start)))
    return digest.digest()


def _find_line_start(file: pa.NativeFile, first: int, end: int) -> int:
    """Return the offset of the first line starting in the byte range [first, end), or ``end`` if there is none."""
    if first == 0:
        return 0
    for start in range(first - 1, end, _SEARCH_BYTES):
        if (
            newline_index := file.read_at(min(_SEARCH_BYTES, end - start), start).find(
                b"\n"
            )
        ) >= 0:
            return start + newline_index + 1
    return end


def _read_line_chunk(chunk_bytes: int, file: pa.NativeFile, row: dict) -> bytes:
    """Read the lines that start in the ``chunk_bytes``-long range at the row's ``place`` offset."""
    stop = min(row["place"]["block"] + chunk_bytes, row["length"])
    start = _find_line_start(file, row["place"]["block"], stop)
    return (
        file.read_at(_find_line_start(file, stop, row["length"]) - start, start)
        if start < stop
        else b""
    )


def _read_file_batches(
    read: Callable[[pa.NativeFile, dict], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = _FileSystemCache()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.to_pylist(), start=1):
            filesystem, path = fs_cache.locate(row["path"])
            with filesystem.open_input_file(path) as file:
                contents.append(read(file, row))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _join_lines(
    lines_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines into chunks. Tasks read lines in file order, so no shuffle is needed."""
    line_offset = 0
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[column]).run_ends for column in ("address", "block")
        ]
        offsets = np.unique(
            np.concatenate([np.arange(0, len(batch), lines_per_chunk), *run_ends])
        )
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["value"]), b"\n")
        metadata = batch.drop_columns("value").take(offsets[:-1])
        yield metadata.append_column(
            "line", pa.array(line_offset + offsets[:-1])
        ).append_column("content", text)
        line_offset += len(batch)


def _address(uri: str) -> str:
    return decode_path(f"regexp_replace({uri}, '^([^/]*):///', '$1:/')")


def _scan_whole_files(
    reader: DataFrameReader, paths: Sequence[str], page: DataFrame
) -> DataFrame:
    contents = project(
        reader.load(paths, "binaryFile"),
        "content",
        address=_address("_metadata.file_path"),
    )
    return derive(
        contents.join(page, "address"), content="substring(content, 1, int(length))"
    )


def _scan_lines(
    reader: DataFrameReader, paths: Sequence[str], page: DataFrame
) -> DataFrame:
    """Read line-aligned chunks with Spark, materializing them because input splits can vary between scans.

    The text reader strips the byte-order mark (BOM) and does not report whether the file ends in a newline.
    Both are inferred from the file length: a stripped BOM removes three bytes, and an extra newline adds one.
    """
    lines = reader.text(paths, lineSep="\n")
    lines = project(
        lines,
        value="binary(value)",
        address="_metadata.file_path",
        block="_metadata.file_block_start",
    )
    schema = "address string, block long, line long, content binary"
    chunks = lines.mapInArrow(partial(_join_lines, LINES_PER_CHUNK), schema)
    chunks = project(
        chunks,
        address=_address("address"),
        place="struct(block, line)",
        content="concat(content, X'0A')",
    )
    chunks = materialize(derive(chunks, bytes="length(content)"))
    totals = aggregate(
        chunks, ["address"], total="sum(bytes)", first="min(place)", last="max(place)"
    )
    stripped_bom = "IF(length > total AND place = first, X'EFBBBF', X'')"
    extra_newline_bytes = "IF(length - total IN (-1, 2) AND place = last, 1, 0)"
    restored_content = (
        f"concat({stripped_bom}, substring(content, 1, bytes - {extra_newline_bytes}))"
    )
    chunks = chunks.join(totals.join(page, "address").hint("broadcast"), "address")
    return project(chunks, *page.columns, "place", content=restored_content)


@dataclass(frozen=True)
class Files:
    """A file inventory. ``rows`` has one row per file, with ``path``, ``length`` and any extra columns.

    ``size`` and ``largest`` are upper bounds on the total and maximum file size in bytes.
    ``direct`` is true if tasks can open the files through PyArrow instead of Spark's readers.
    """

    rows: DataFrame
    size: int = 0
    largest: int = 0
    direct: bool = True

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Files":
        """Materialize a recursive listing of ``root`` (a folder or single file), including hidden and empty files."""
        root_path, listings = StoragePath(spark, root), []
        if not root_path.exists():
            return cls(create_small_table(spark, [], _INVENTORY_SCHEMA))
        if not is_pyarrow_accessible(root_path):
            pages = (
                materialize(create_small_table(spark, page, _INVENTORY_SCHEMA))
                for page in batched(root_path.walk(), _FILES_PER_PAGE)
            )
            return cls(
                union_all([create_small_table(spark, [], _INVENTORY_SCHEMA), *pages]),
                direct=False,
            ).stored()
        pending_df = create_small_table(spark, [(str(root_path),)], "path string")
        num_pending = 1
        while num_pending:
            pending_df = (
                pending_df.repartition(
                    min(num_pending, get_shuffle_partitions(spark)), "path"
                )
                if num_pending > 1
                else pending_df
            )
            entries_df = pending_df.mapInArrow(_walk, _INVENTORY_SCHEMA)
            entries_df, metrics = materialize_and_measure(
                entries_df, folders="count_if(length IS NULL)", **_SIZE_METRICS
            )
            listings.append(
                cls(
                    entries_df.where("length IS NOT NULL"),
                    metrics["size"],
                    metrics["largest"],
                )
            )
            pending_df = entries_df.where("length IS NULL").select("path")
            num_pending = metrics["folders"]
        return cls.together(listings)

    @classmethod
    def together(cls, parts: Iterable["Files"]) -> "Files":
        dfs, sizes, max_sizes, direct_flags = zip(
            *((part.rows, part.size, part.largest, part.direct) for part in parts)
        )
        return cls(union_all(dfs), sum(sizes), max(max_sizes), all(direct_flags))

    def with_rows(self, rows: DataFrame) -> "Files":
        """Return a copy with new ``rows``, which must describe the same files or a subset of them."""
        return replace(self, rows=rows)

    def where(self, condition: str) -> "Files":
        return self.with_rows(self.rows.where(condition))

    def stored(self) -> "Files":
        """Materialize the inventory as a scratch table and compute its exact size metrics."""
        df, metrics = materialize_and_measure(self.rows, **_SIZE_METRICS)
        return replace(self, rows=df, **metrics)

    def fingerprint(self) -> str:
        """Return a metadata hash that changes when a file is added, removed or rewritten. No files are opened."""
        return self.rows.selectExpr(
            "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modified)))"
        ).first()[0]

    def whole(self) -> DataFrame:
        """Return the rows of non-empty files, with the first ``length`` bytes of each file as ``content``."""
        return (
            self._fetched(self.rows, _read_content)
            if self.direct
            else self._scanned(_scan_whole_files)
        )

    def decoded(
        self, decode: Callable[[Iterator], Iterator[pa.RecordBatch]], columns: str
    ) -> DataFrame:
        """Apply ``decode`` to the Arrow batches of ``whole``, reading and decoding in the same worker when possible."""
        if not self.direct:
            return self.whole().mapInArrow(decode, columns)
        return self._dealt(self.rows).mapInArrow(
            lambda batches: decode(_read_file_batches(_read_content, batches)), columns
        )

    def chunks(self) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Read non-empty files as one row per line-aligned chunk, with ``place`` as the sort key within a file.

        Also returns a function that reloads ``content`` for (path, length, place) rows.
        """
        if not self.direct:
            chunks = self.with_rows(
                self.rows.select("path", "length").distinct()
            )._scanned(_scan_lines)
            chunks_with_metadata = join_skewed(chunks, self.rows, ["path", "length"])
            return chunks_with_metadata, lambda keys_df: chunks.join(
                keys_df, ["path", "length", "place"]
            )
        read_chunks = partial(
            self._fetched, read=partial(_read_line_chunk, CHUNK_BYTES)
        )
        offsets_expr = f"transform(sequence(0L, length - 1, {CHUNK_BYTES}), at -> named_struct('block', at, 'line', 0L))"
        chunks = read_chunks(
            derive(self.rows.where("length > 0"), place=f"explode({offsets_expr})")
        )
        return chunks.where("length(content) > 0"), read_chunks

    def with_digests(self) -> DataFrame:
        """Return all rows, with the SHA-256 hash of each file's content as ``digest``."""
        if self.direct:
            hashed_df = derive(
                self._fetched(self.rows, _compute_digest), digest="lower(hex(content))"
            )
        else:
            hashed_df = derive(self.whole(), digest="sha2(content, 256)")
        return hashed_df.drop("content").unionByName(
            derive(self.rows.where("length = 0"), digest="sha2('', 256)")
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        parallelism = min(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(self.size / _LEAST_TASK_BYTES),
        )
        return rows.where("length > 0").repartition(
            max(parallelism, 1 + self.size // _MOST_TASK_BYTES), *rows.columns
        )

    def _fetched(
        self, rows: DataFrame, read: Callable[[pa.NativeFile, dict], bytes]
    ) -> DataFrame:
        schema = StructType([*rows.schema]).add("content", "binary").toNullable()
        return self._dealt(rows).mapInArrow(partial(_read_file_batches, read), schema)

    def _scanned(
        self, scan: Callable[[DataFrameReader, Sequence[str], DataFrame], DataFrame]
    ) -> DataFrame:
        spark = self.rows.sparkSession
        schema = StructType([*self.rows.schema]).add("address", "string")

        def scan_page(page: Sequence) -> DataFrame:
            mount_table = uuid.uuid4().hex
            uris = [file.path for file in page]
            mounts = {}
            for i, path in enumerate(uris):
                if re.search(rf"/[._][^/]*\Z|{SPECIAL_SUFFIX_PATTERN}", path):
                    mounts[f"fs.viewfs.mounttable.{mount_table}.link./{i}"] = quote(
                        path, safe="/:@"
                    )
                    uris[i] = f"viewfs://{mount_table}/{i}"
            metadata_df = create_small_table(
                spark, [(*file, uri) for file, uri in zip(page, uris)], schema
            )
            reader = spark.read.options(recursiveFileLookup=True, **mounts)
            return scan(
                reader, [*map(escape_glob, uris)], metadata_df.hint("broadcast")
            ).drop("address")

        pages = batched(
            self.rows.where("length > 0").toLocalIterator(), _FILES_PER_PAGE
        )
        return union_all([*map(scan_page, pages)] or [scan_page([])])
