"""Apply copy-on-write updates to a large table by rewriting only the files that contain affected rows."""

import posixpath
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.filesystem import StoragePath
from boxreel.operators.joins import prefilter_by_keys
from boxreel.sources.layout import Layout
from boxreel.sources.store import Transaction

RowFilter = Callable[[DataFrame], DataFrame]

_FILE_COLUMN = "_file"


def build_id_filter(ids_df: DataFrame, column: str) -> RowFilter:
    """Build a filter for rows whose ``column`` is in ``ids_df``, using min/max statistics to skip out-of-range files."""
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()

    def filter_by_ids(rows: DataFrame) -> DataFrame:
        candidates_df = prefilter_by_keys(
            rows.where(F.col(column).between(F.lit(min_id), F.lit(max_id))),
            ids_df,
            [column],
        )
        return (
            candidates_df.select(column, _FILE_COLUMN)
            .distinct()
            .join(ids_df, column, "semi")
        )

    return filter_by_ids


def _address(uri: str) -> str:
    return unquote(re.sub(r"\A([^/]*):///", r"\1:/", uri))


class AffectedFiles:
    """A table's data files that contain rows matching ``row_filter``. All other files are left untouched.

    ``row_filter`` must only filter, so that its predicates are pushed down to the scan. Only the matching
    file paths are collected to the driver, which already needs them to plan any scan of the table.
    """

    def __init__(self, txn: Transaction, name: str, row_filter: RowFilter):
        self._draft = txn
        self._name = name
        self._table = txn.read(name)
        if txn.has_upserts(name) or not txn.folders(name):
            # Upserts are only valid together with their base files, so any change merges them in a full rewrite.
            self.rows = self._table
            self._kept = []
            self.found = txn.has_upserts(name)
            return
        matched_files_df = (
            row_filter(
                self._table.withColumn(_FILE_COLUMN, F.col("_metadata.file_path"))
            )
            .select(_FILE_COLUMN)
            .distinct()
        )
        affected, self._kept = self._split(
            {_address(uri) for (uri,) in matched_files_df.collect()}
        )
        self.rows = self._read(affected)
        self.found = bool(affected)

    @property
    def other_rows(self) -> DataFrame:
        return self._read(self._kept)

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        unchanged_facts: Sequence[str] = (),
        new_keys: bool = False,
    ) -> DataFrame:
        """Replace the entire contents of the affected files with ``rows`` and return the written rows."""
        txn = self._draft
        name = self._name
        layout = layout.unless_set(self._draft, self._name)
        preserved_metadata = {
            key: value
            for key, value in txn.facts(name).items()
            if key in unchanged_facts
        }
        written_paths = layout.write_files(
            txn, name, rows, in_ranges=self.found and not new_keys
        )
        # If no files are replaced, register a plain append so that streaming readers can consume it.
        paths = self._kept + written_paths if self.found else written_paths
        txn.register(
            name, paths, rows.schema, append=not self.found, layout=asdict(layout)
        )
        txn.facts(name).update(preserved_metadata)
        return txn.read_places(name, written_paths)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return (
            self._draft.read_places(self._name, paths)
            if paths
            else self._table.limit(0)
        )

    def _split(self, matched_files: set[str]) -> tuple[list[str], list[str]]:
        affected = []
        unaffected = []
        matched_folders = set(map(posixpath.dirname, matched_files))
        for path in self._draft.folders(self._name):
            uri = str(StoragePath(self._draft.spark, path))
            if uri in matched_folders:
                folder_files = set(map(_address, self._read([path]).inputFiles()))
                affected += sorted(folder_files & matched_files)
                unaffected += sorted(folder_files - matched_files)
            elif uri in matched_files or any(
                folder.startswith(f"{uri}/") for folder in matched_folders
            ):
                # Subfolders may encode partition columns, so a folder that has them is always rewritten in full.
                affected.append(path)
            else:
                unaffected.append(path)
        return affected, unaffected
