"""Discover input files in landing folders and write output files with explicit names.

A landing folder either has a subfolder per feed or contains files whose names are prefixed with
their feed (case-insensitive). If the caller specifies the feed, it is not inferred from names. Small
files may also arrive packed in a table, one row per file.
"""

import posixpath
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from boxreel.filesystem import StoragePath, TempDirectory
from boxreel.functions.frames import derive, project
from boxreel.functions.sql import ColumnOrName, literal
from boxreel.runtime import (
    is_broadcastable,
    new_scratch_path,
    get_shuffle_partitions,
    create_small_table,
)
from boxreel.sources.inventory import (
    SPECIAL_SUFFIX_PATTERN,
    Files,
    decode_path,
    is_pyarrow_accessible,
    unpack_files,
)
from boxreel.sources.store import Store

_NAMES_PER_PAGE, _RENAMES_AT_ONCE = 10_000, 8


def escape_file_name(name: ColumnOrName) -> Column:
    """Escape only the characters that would allow path traversal or make Spark skip or decompress the file.

    Names too long for the file system are split across subfolders. ``unescape_file_name`` is the inverse.
    """
    for character in "%/\\:~\0":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    name = F.regexp_replace(
        F.regexp_replace(name, rf"\A\.|{SPECIAL_SUFFIX_PATTERN}", "%2E"), r"\A_", "%5F"
    )
    has_valid_length = F.octet_length(name).between(1, 245)
    return F.when(has_valid_length, name).otherwise(
        F.regexp_replace(name, r"(?s)(.{60}|\A\z)", "$1~/~")
    )


def unescape_file_name(name: str) -> str:
    """Return a SQL expression that reverses ``escape_file_name``."""
    return decode_path(f"replace({name}, '~/~', '')")


def write_files(lines: DataFrame, folder: str) -> None:
    """Write each ``line``, followed by a newline, to the file given by ``name``, ordered by ``line_no``.

    Uses Spark's text writer and commit protocol, so it works on any file system Spark can write to and
    discards output from failed or duplicate task attempts. Files are renamed after the commit.
    """
    spark = lines.sparkSession
    target = StoragePath(lines.sparkSession, folder)
    staging_dir = TempDirectory(spark, posixpath.dirname(str(target)), "unnamed")
    keyed_df = derive(lines, key="md5(name)")
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(lines)
        else get_shuffle_partitions(spark)
    )
    sorted_df = keyed_df.repartition(num_partitions, "key").sortWithinPartitions(
        "key", "line_no"
    )

    def rename_file(file: Row) -> None:
        staging_dir.hand_over(f"key={file.key}", f"{folder}/{file.name}")

    target.make_folder()
    try:
        writer = project(sorted_df, "key", line="string(line)").write.partitionBy("key")
        writer.option("maxRecordsPerFile", 0).text(
            str(staging_dir), compression="none", lineSep="\n"
        )
        for page in batched(
            keyed_df.select("key", "name").distinct().toLocalIterator(), _NAMES_PER_PAGE
        ):
            for parent in {posixpath.dirname(file.name) for file in page}:
                StoragePath(spark, f"{folder}/{parent}").make_folder()
            with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
                list(pool.map(rename_file, page))
    finally:
        staging_dir.discard()


def _build_feed_filter(feeds: Sequence[str]) -> str:
    return f"feed IN ({', '.join(map(literal, feeds))})" if feeds else "true"


def _unpack_to_folder(packed: DataFrame, folder: str) -> None:
    """Unpack a table into a landing folder. Both code paths add a trailing newline, because Spark's writer does."""
    (content_column,), target = set(packed.columns) - {
        "file_name",
        "feed",
    }, StoragePath(packed.sparkSession, folder)
    feed = F.expr(r"IF(feed RLIKE r'\A[a-z]{1,60}\z', feed, '-')")
    files_df = packed.select(
        F.concat_ws("/", feed, escape_file_name("file_name")), content_column
    ).toDF("name", "line")
    target.make_folder()
    if is_pyarrow_accessible(target):
        unpack_files(
            project(files_df, "name", content="concat(binary(line), X'0A')"), target
        )
    else:
        write_files(derive(files_df, line_no="1"), folder)


@dataclass(frozen=True)
class FileBatch:
    """A batch of input ``files`` with ``feed``, ``file_name`` and ``has_extension`` columns.

    ``missing`` lists the (feed, name) of each requested file that does not exist.
    """

    files: Files
    missing: Sequence[tuple[str | None, str]] = ()

    def of(self, *feeds: str) -> Files:
        """Return the files with the expected extension for the given feeds (all feeds by default)."""
        return self.files.where(f"has_extension AND {_build_feed_filter(feeds)}")

    def listing(self, *feeds: str) -> DataFrame:
        """List each file's feed, file_name and ``problem``: null, missing, other_extension, unknown_feed or empty.

        ``feeds`` lists the known feeds. If omitted, all feeds are accepted.
        """
        problem = f"""CASE WHEN NOT has_extension THEN 'other_extension' WHEN NOT {_build_feed_filter(feeds)} THEN 'unknown_feed'
            WHEN length = 0 THEN 'empty' END"""
        existing_df = project(self.files.rows, "feed", "file_name", problem=problem)
        missing_rows = [(*file, "missing") for file in self.missing]
        return (
            existing_df.union(
                create_small_table(
                    existing_df.sparkSession,
                    missing_rows,
                    existing_df.schema.toNullable(),
                )
            )
            if missing_rows
            else existing_df
        )

    def skipped(self, *feeds: str) -> DataFrame:
        """Return the files skipped for an unexpected extension or unknown feed, with the ``reason``."""
        skipped_df = self.listing(*feeds).where(
            "problem IN ('other_extension', 'unknown_feed')"
        )
        return project(skipped_df, "file_name", reason="problem")


@dataclass(frozen=True)
class Landing:
    """A single input file, or a landing folder that is searched recursively for one or more feeds.

    In a folder, only files matching ``extension`` (case-insensitive) are read. If ``feed`` is set, all
    files are assigned to it and identified by their path relative to the folder.
    """

    spark: SparkSession
    path: str
    extension: str = ""
    feed: str | None = None
    is_restored: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source: str,
        extension: str,
        packed: str,
        feeds: Sequence[str] = (),
        feed: str | None = None,
        restore_to: str | None = None,
    ) -> "Landing":
        """Open ``source``. If it contains the table ``packed``, unpack its ``feeds``, by default to a scratch path."""
        store = Store(spark, source) if StoragePath(spark, source).is_folder() else None
        if not (store and store.has(packed)):
            return cls(spark, source, extension, feed)
        folder = restore_to or new_scratch_path(spark, packed)
        _unpack_to_folder(store.read(packed).where(_build_feed_filter(feeds)), folder)
        return cls(spark, folder, is_restored=True)

    def required(self) -> "Landing":
        if not StoragePath(self.spark, self.path).exists():
            raise FileNotFoundError(f"There is no file or folder {self.path}.")
        return self

    def inventory(self) -> FileBatch:
        """List the files currently present, each with its ``relative`` path."""
        root = StoragePath(self.spark, self.path)
        files = Files.under(self.spark, self.path)
        folder, extension = (
            (str(root), self.extension)
            if root.is_folder()
            else (posixpath.dirname(str(root)), "")
        )
        if self.feed is None:
            feed_expr = (
                r"lower(regexp_extract(relative, r'\A([^/]*(?=/)|[A-Za-z]*)', 1))"
            )
            name_expr = r"regexp_replace(relative, r'\A[^/]*/', '')"
        else:
            feed_expr = literal(self.feed)
            name_expr = "relative"
        df = derive(
            files.rows, relative=f"substring(path, {len(folder.rstrip('/')) + 2})"
        )
        df = derive(
            df,
            feed=feed_expr,
            file_name=name_expr,
            has_extension=f"endswith(lower(relative), {literal(extension)})",
        )
        if self.is_restored:
            # Exclude the trailing newline added during unpacking, which is not part of the original file.
            df = derive(
                df, file_name=unescape_file_name("file_name"), length="length - 1"
            )
        return FileBatch(
            files.with_rows(df),
            [] if root.exists() else [(self.feed, posixpath.basename(str(root)))],
        )


def resolve_input_files(
    spark: SparkSession, feeds_by_path: Mapping[str, str], extension: str, packed: str
) -> FileBatch:
    """Resolve the given file and folder paths into one batch, tagging each file with its feed.

    With multiple input paths, file names are prefixed with their input path to keep them unique.
    """
    inventories, missing = [], []
    for path, feed in feeds_by_path.items():
        batch = Landing.at(spark, path, extension, packed, feed=feed).inventory()
        if len(feeds_by_path) == 1:
            return batch
        is_folder = StoragePath(spark, path).is_folder()
        full_name_expr = (
            f"concat({literal(path.rstrip('/'))}, '/', file_name)"
            if is_folder
            else literal(path)
        )
        inventories.append(
            batch.files.with_rows(derive(batch.files.rows, file_name=full_name_expr))
        )
        missing += [(feed, path) for _ in batch.missing]
    return FileBatch(Files.together(inventories), missing)
