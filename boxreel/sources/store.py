"""A directory of named Parquet tables with atomic, multi-table commits.

A job writes to a new version directory and then commits a small manifest under ``_versions``
that lists each table's directories. Readers use the latest manifest, so they never see a
partially written table, appends write only the new rows, and nothing is overwritten.
Upserts also write only their changes, which are merged on read until the table is compacted.
Tables not listed in a manifest are read from ``<name>.parquet``. A store supports one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxreel.filesystem import (
    StoragePath,
    TempDirectory,
    fingerprint_files,
    escape_glob,
)
from boxreel.functions.frames import aggregate, project
from boxreel.runtime import (
    run_in_parallel,
    new_scratch_path,
    create_small_table,
    write_parquet,
)
from boxreel.sources.buckets import read_bucketed

# A DataFrame, or a callable that builds one.
Output = DataFrame | Callable[[], DataFrame]
# Glob for a store's manifests, relative to its root directory.
MANIFEST_GLOB = "_versions/[0-9]*.json"


def _build_changelog_schema(schema: StructType) -> StructType:
    return (
        StructType([*schema])
        .add("_removed", "boolean")
        .add("_version", "integer")
        .toNullable()
    )


class Snapshot:
    """The tables, file outputs and metadata of a single store version."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict[str, Any]):
        self.spark = spark
        self.path = path
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the tables, such as the last micro-batch applied."""
        return self._manifest["notes"]

    @property
    def table_names(self) -> list[str]:
        """Sorted names of the tables in the manifest."""
        return sorted(self._manifest["tables"])

    @property
    def file_folders(self) -> dict[str, str]:
        """Directories of non-table outputs, such as CSV exports, keyed by name."""
        return {
            name: self._place(part) for name, part in self._manifest["files"].items()
        }

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"] or bool(self._parts(name))

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet paths. A partially rewritten directory is listed as individual files."""
        return [self._place(part) for part in self._parts(name)]

    def read(self, name: str, if_absent: str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``if_absent`` provides a schema, return an empty DataFrame."""
        if key := self._entry(name).get("key"):
            return (
                self._merged(name, self._parts(name), key)
                .where("_removed IS NULL")
                .drop("_removed", "_version")
            )
        if bucket_spec := self.facts(name).get("buckets"):
            return read_bucketed(
                self.spark, *self.folders(name), self.schema(name), *bucket_spec
            )
        if self.has(name):
            return self._read_parts(self._parts(name), self.schema(name))
        if if_absent is None:
            raise FileNotFoundError(f"There is no table '{name}' in {self.path}.")
        return create_small_table(self.spark, [], if_absent)

    def read_places(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's paths, as returned by ``folders``."""
        return self._read_parts([*map(self._part, paths)], self.schema(name))

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing their files in parallel."""
        return run_in_parallel(self.spark, [partial(self.read, name) for name in names])

    def read_by_name(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(names)
        return dict(zip(names, self.read_all(*names)))

    def schema(self, name: str) -> StructType | None:
        """Return a table's schema, or None if it is not in the manifest."""
        return (
            StructType.fromJson(schema_json)
            if (schema_json := self._entry(name).get("schema"))
            else None
        )

    def facts(self, name: str) -> dict[str, Any]:
        """Return metadata about a table's rows, such as the next free ID. It is cleared when the rows change."""
        return self._entry(name).get("facts", {})

    def layout(self, name: str) -> dict[str, Any] | None:
        """Return the layout settings a table was written with, so that later writes can reuse them."""
        return self._entry(name).get("layout")

    def has_upserts(self, name: str) -> bool:
        return "key" in self._entry(name)

    def is_at(self, other: "Snapshot") -> bool:
        return self._address == other._address

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a digest that changes when any file in the given tables is added, removed or rewritten."""
        return fingerprint_files(
            self.spark, [folder for name in names for folder in self.folders(name)]
        )

    def origin(self, name: str) -> str | None:
        """Return the version directory of a table's last overwrite, or None if it has only had appends."""
        return self._entry(name).get("origin")

    def additions(self, name: str, since: int) -> dict[int, list[str]]:
        """Return the paths added to a table in each version from ``since`` onward. Compaction leaves them intact."""
        paths_by_version, added = {}, self._entry(name).get("added")
        while added and added["version"] >= since:
            paths_by_version[added["version"]] = [
                self._place(part) for part in added["parts"]
            ]
            previous_manifest = added["after"] and json.loads(
                self._marker(added["after"]).read_text()
            )
            added = previous_manifest and previous_manifest["tables"][name]["added"]
        return dict(sorted(paths_by_version.items()))

    def _shared(self, names: Iterable[str]) -> Iterator[tuple[str, dict[str, Any]]]:
        for name in filter(self.has, names):
            parts = [
                part if ":" in part else f"{self._address}/{part}"
                for part in self._parts(name)
            ]
            yield name, {
                "facts": {},
                **copy.deepcopy(self._entry(name)),
                "parts": parts,
                "added": None,
            }

    def _marker(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_versions/{version:010d}.json")

    def _merged(self, name: str, parts: Sequence[str], key: Sequence[str]) -> DataFrame:
        """Return the latest row per key, including ``_removed`` tombstones. Only the delta parts are aggregated."""
        base_df, delta_df = (
            self._read_parts(subset, _build_changelog_schema(self.schema(name)))
            for subset in (parts[:1], parts[1:])
        )
        latest_df = aggregate(
            project(delta_df, *key, _row="struct(*)"),
            key,
            _row="max_by(_row, nvl(_row._version, 0))",
        )
        return latest_df.select("_row.*").unionByName(
            base_df.join(delta_df.select(*key), list(key), "anti")
        )

    def _entry(self, name: str) -> dict[str, Any]:
        return self._manifest["tables"].get(name, {})

    def _parts(self, name: str) -> list[str]:
        if entry := self._entry(name):
            return entry["parts"]
        unversioned_part = f"{name}.parquet"
        return (
            [unversioned_part]
            if StoragePath(self.spark, self._place(unversioned_part)).exists()
            else []
        )

    def _place(self, part: str) -> str:
        """Resolve a part, which is either relative to the store or the URI of files shared with another store."""
        return part if ":" in part else f"{self.path}/{part}"

    def _part(self, path: str) -> str:
        return path.removeprefix(f"{self.path}/").removeprefix(f"{self._address}/")

    @cached_property
    def _address(self) -> str:
        return str(StoragePath(self.spark, self.path))

    def _read_parts(self, parts: Sequence[str], schema: StructType | None) -> DataFrame:
        if not parts:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.load(
            [escape_glob(self._place(part)) for part in parts], "parquet", schema
        )


class Transaction(Snapshot):
    """An uncommitted store version, visible only to the job writing it."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any], folder: str
    ):
        super().__init__(spark, path, manifest)
        self._folder = folder

    def create_empty(self, name: str, columns: str) -> None:
        """Create or replace a table with the given DDL schema and no rows."""
        self._register(name, [], StructType.fromDDL(columns))

    def write(self, name: str, df: Output, append: bool = False) -> DataFrame:
        """Overwrite or append to a table, and return the written rows."""
        df = df if isinstance(df, DataFrame) else df()
        part = f"{self._folder}/{name}"
        write_parquet(df, self._place(part))
        self._register(name, [part], df.schema, append)
        return self._read_parts([part], df.schema)

    def write_all(self, tables: Mapping[str, Output], append: bool = False) -> None:
        """Write independent tables in parallel."""
        run_in_parallel(
            self.spark,
            [partial(self.write, name, df, append) for name, df in tables.items()],
        )

    def write_routed(
        self,
        df: DataFrame,
        route_col: str,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> list[DataFrame]:
        """Write several tables in one pass: ``route_col`` names each row's table, and ``tables`` lists their columns."""
        root = f"{self._folder}/{next(iter(tables))}"
        written_dfs = []
        write_parquet(df, self._place(root), partition_by=route_col)
        partitions = StoragePath(self.spark, self._place(root)).names(f"{route_col}=*")
        for name, columns in tables.items():
            parts = (
                [f"{root}/{route_col}={name}"]
                if f"{route_col}={name}" in partitions
                else []
            )
            self._register(
                name,
                parts,
                StructType([df.schema[column] for column in columns]),
                append,
            )
            written_dfs.append(self._read_parts(parts, self.schema(name)))
        return written_dfs

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], removed: str = "false"
    ) -> None:
        """Upsert ``df``, whose keys must be unique and non-null. Rows matching ``removed`` delete their key."""
        schema = self.schema(name) or self.read(name).schema
        part = f"{self._folder}/{name}"
        changes_df = project(
            df,
            *schema.names,
            _removed=f"IF({removed}, true, NULL)",
            _version=str(self.version),
        )
        write_parquet(changes_df.to(_build_changelog_schema(schema)), self._place(part))
        self._register(name, [*self._parts(name), part], schema)
        self._entry(name)["key"] = list(key)

    def compact(self, name: str, keep: int = 0) -> None:
        """Compact the small parts left by appends into one, excluding the ``keep`` largest.

        For a table with upserts, only the base part can be kept, and only if it is larger than all deltas combined.
        """
        parts = self._parts(name)
        key = self._entry(name).get("key")
        compacted_part = f"{self._folder}/{name}_compacted"
        if len(parts) <= keep + 1:
            return
        sizes = {
            part: StoragePath(self.spark, self._place(part)).size() for part in parts
        }
        if key:
            retained_parts = (
                parts[:1] if keep and 2 * sizes[parts[0]] > sum(sizes.values()) else []
            )
            df = (
                self._merged(name, parts[1:], key)
                if retained_parts
                else self.read(name)
            )
        else:
            retained_parts = sorted(parts, key=sizes.get, reverse=True)[:keep]
            df = self._read_parts(
                [part for part in parts if part not in retained_parts],
                self.schema(name),
            )
        write_parquet(df.hint("rebalance"), self._place(compacted_part))
        self._entry(name)["parts"] = [*retained_parts, compacted_part]

    def new_folder(self, name: str) -> str:
        """Return a unique data path in this version. Add it to the table with ``register`` or ``rearrange``."""
        return self._place(f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}")

    def register(
        self,
        name: str,
        paths: Sequence[str],
        schema: StructType,
        append: bool,
        layout: dict[str, Any] | None,
    ) -> None:
        """Register existing directories and files, replacing or appending to a table's data."""
        self._register(name, [*map(self._part, paths)], schema, append)
        self._entry(name)["layout"] = layout

    def rearrange(
        self,
        name: str,
        paths: Sequence[str],
        schema: StructType,
        layout: dict[str, Any] | None,
    ) -> None:
        """Record new paths for a table whose rows are unchanged. Its row metadata and streams remain valid."""
        entry = self._manifest["tables"].setdefault(name, {"facts": {}})
        entry.update(
            parts=[*map(self._part, paths)], schema=schema.jsonValue(), layout=layout
        )
        entry.pop("key", None)
        entry["facts"].pop("buckets", None)

    def share(self, source: Snapshot, names: Iterable[str]) -> None:
        """Shallow-clone the given tables from ``source``, skipping any that it does not have."""
        if not self.is_at(source):
            for name, entry in source._shared(names):
                added = {
                    "version": self.version,
                    "parts": entry["parts"],
                    "after": None,
                }
                self._manifest["tables"][name] = {
                    **entry,
                    "origin": self._folder,
                    "added": added,
                }

    def new_file_folder(self, name: str) -> str:
        """Register and return a path for a file output, replacing any previous output with this name."""
        self._manifest["files"][name] = f"{self._folder}/{name}"
        return self._place(self._manifest["files"][name])

    def _register(
        self, name: str, parts: list[str], schema: StructType, append: bool = False
    ) -> None:
        last_added = self._entry(name).get("added") if append else None
        self._manifest["tables"][name] = {
            **(self._entry(name) if append else {"origin": self._folder}),
            "parts": (self._parts(name) if append else []) + parts,
            "added": {
                "version": self.version,
                "parts": parts,
                "after": last_added and self._version_before(last_added),
            },
            "schema": schema.jsonValue(),
            "facts": {},
        }

    def _version_before(self, added: dict[str, Any]) -> int | None:
        """Return the previous version that added data, allowing for a table created and populated in one version."""
        return added["version"] if added["version"] < self.version else added["after"]


class Store(Snapshot):
    """The latest version of a directory of tables, or an empty scratch store if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = str(path).rstrip("/") if path else new_scratch_path(spark, "store")
        manifest_path = StoragePath(spark, path).last_match(MANIFEST_GLOB)
        empty_manifest = {"version": 0, "tables": {}, "files": {}, "notes": {}}
        super().__init__(
            spark,
            path,
            (
                json.loads(StoragePath(spark, manifest_path).read_text())
                if manifest_path
                else empty_manifest
            ),
        )

    @contextmanager
    def new_version(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit. If the block raises, readers stay on the current version."""
        manifest = {**copy.deepcopy(self._manifest), "version": self.version + 1}
        folder = TempDirectory(self.spark, self.path, f"v{manifest['version']}")
        try:
            yield Transaction(self.spark, self.path, manifest, folder.name)
        except Exception:
            folder.discard()
            raise
        self._marker(manifest["version"]).create_text(json.dumps(manifest, indent=1))
        self._manifest = manifest

    def publish(self, tables: Mapping[str, Output]) -> "Store":
        """Overwrite the given tables in a single commit."""
        with self.new_version() as txn:
            txn.write_all(tables)
        return self

    def branch(self, names: Iterable[str]) -> "Store":
        """Return a scratch store for dry runs, initialized with shallow clones of the given tables."""
        scratch_store = Store(self.spark)
        scratch_store._manifest["tables"].update(self._shared(names))
        return scratch_store

    def retired_folders(self) -> list[str]:
        """Return old version directories that the latest version no longer references. No job deletes them."""
        parts = [
            *self._manifest["files"].values(),
            *(part for name in self.table_names for part in self._parts(name)),
        ]
        unreferenced = set(StoragePath(self.spark, self.path).names("v[0-9]*-*")) - {
            part.split("/")[0] for part in parts
        }
        return sorted(
            self._place(name)
            for name in unreferenced
            if not name.startswith(f"v{self.version + 1}-")
        )
