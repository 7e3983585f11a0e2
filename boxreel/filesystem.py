"""File and directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of the data files under ``paths`` without opening them."""
    if not paths:
        return ""
    files_df = spark.read.load(
        [escape_glob(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


class StoragePath:
    """A file or directory on local or shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Yield the URI, size and modification time of this file, or recursively of every file in this directory."""
        listings = [self._fs.listStatusIterator(self._path)]
        while listings:
            if not listings[-1].hasNext():
                listings.pop()
            elif (status := listings[-1].next()).isDirectory():
                listings.append(self._fs.listStatusIterator(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the path of the last entry, in name order, that matches a glob pattern in this directory, or None."""
        statuses = self._matching(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))

    def _matching(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._new_path(f"{escape_glob(str(self))}/{pattern}"))
            or []
        )


class TempDirectory(StoragePath):
    """A directory with a unique random name. These are the only directories the package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")

    @cached_property
    def _without_checksums(self):
        """The raw file system, used so that a local file's hidden checksum file is not moved along with it."""
        checksum_fs_class = getattr(
            self._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )._java_lang_class
        return (
            self._fs.getRawFileSystem()
            if checksum_fs_class.isInstance(self._fs)
            else self._fs
        )

    def hand_over(self, subdir: str, target_path: str) -> None:
        """Move the single file in ``subdir`` to ``target_path`` on the same file system."""
        source = self._fs.listStatus(self._new_path(self._path, subdir))[0]
        target = self._new_path(target_path)
        if not (
            self._without_checksums.rename(source.getPath(), target)
            or self._fs.exists(target)
        ):
            raise OSError(f"A written file could not be named {target_path}.")

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)
