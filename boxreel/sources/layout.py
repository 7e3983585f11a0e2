"""Partition and cluster table data so that small changes read and write few files.

Each file has a bounded row count and covers one range of the table's sort key. Tables with a date
column are also partitioned by calendar month. Sparse months share a partition to avoid the small
files problem, at the cost of scanning a bounded number of extra rows when reading a single month.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from boxreel.filesystem import StoragePath
from boxreel.functions.frames import aggregate, derive
from boxreel.functions.sql import quoted
from boxreel.runtime import (
    materialize_and_measure,
    get_shuffle_partitions,
    create_small_table,
    write_parquet,
)
from boxreel.sources.store import Transaction, Snapshot

_PARTITION_COLUMN = "months"
# Suffix for shared partitions that are less than half full, so compaction can identify them without reading them.
_SPARSE_MARKER = "_thin"
_MONTH_PATTERN = r"(-?\d+)-(\d\d)"


def month_of(date_column: str) -> str:
    """Return a SQL expression for a date column's month index (months since year 0). Null dates map to 0."""
    return (
        f"nvl(12 * year({quoted(date_column)}) + month({quoted(date_column)}) - 1, 0)"
    )


def format_month(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def parse_month(name: str) -> int:
    """Parse a ``yyyy-MM`` string into a month index."""
    if (
        not (match := re.fullmatch(_MONTH_PATTERN, name))
        or not 1 <= int(match[2]) <= 12
    ):
        raise ValueError(f"'{name}' is no month of the form yyyy-MM.")
    return 12 * int(match[1]) + int(match[2]) - 1


def materialize_with_months(
    df: DataFrame, date_column: str, condition: str = "true"
) -> tuple[DataFrame, set[int]]:
    """Materialize ``df`` and return it with the distinct months of the rows matching ``condition``.

    Months have low cardinality, so they are safe to collect to the driver.
    """
    df, metrics = materialize_and_measure(
        df, months=f"collect_set(IF({condition}, {month_of(date_column)}, NULL))"
    )
    return df, set(metrics["months"])


def _parse_partition_months(path: str) -> range | None:
    """Return the month range covered by a folder or file path, or None if it is not partitioned by month."""
    match = re.search(
        rf"/{_PARTITION_COLUMN}=([-\d]+)_([-\d]+)({_SPARSE_MARKER})?(/[^/]*)?\Z", path
    )
    return match and range(parse_month(match[1]), parse_month(match[2]) + 1)


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: files of at most ``file_rows`` rows, range-partitioned and sorted by ``order``.

    If ``order`` is empty, rows are written unsorted. If ``day`` names a date column, the table is partitioned
    by month, and adjacent months share a partition as long as their total stays within ``shared_rows``.
    """

    order: tuple[str, ...] = ()
    day: str | None = None
    shared_rows: int = 10_000
    file_rows: int = 2_000_000

    def unless_set(self, snapshot: Snapshot, name: str) -> "Layout":
        """Return the layout the table was last written with, falling back to this one."""
        stored_layout = snapshot.layout(name)
        return (
            Layout(**{**stored_layout, "order": tuple(stored_layout["order"])})
            if stored_layout
            else self
        )

    def read_months(
        self, snapshot: Snapshot, name: str, months: Collection[int], if_absent: str
    ) -> DataFrame:
        """Read a table's rows for the given months, pruning other partitions before listing files.

        Files that are not partitioned by month are skipped where their statistics allow.
        """
        paths = [
            path
            for path in snapshot.folders(name)
            if not set(months).isdisjoint(_parse_partition_months(path) or months)
        ]
        if not paths:
            return create_small_table(
                snapshot.spark, [], snapshot.schema(name) or if_absent
            )
        first_month, last_month = (
            f"add_months(DATE '0000-01-01', {month})"
            for month in (min(months), max(months))
        )
        df = snapshot.read_places(name, paths).where(
            f"{quoted(self.day)} BETWEEN {first_month} AND last_day({last_month})"
        )
        return df.where(f"{month_of(self.day)} IN ({', '.join(map(str, months))})")

    def write(
        self, draft: Transaction, name: str, df: DataFrame, append: bool = False
    ) -> DataFrame:
        """Overwrite or append to a table and return the written rows. ``df`` is evaluated more than once."""
        paths = self.write_files(draft, name, df)
        draft.register(name, paths, df.schema, append, asdict(self))
        return draft.read_places(name, paths)

    def write_files(
        self, draft: Transaction, name: str, df: DataFrame, in_ranges: bool = False
    ) -> list[str]:
        """Write data files without registering them in the table, and return their folder paths.

        Set ``in_ranges`` if ``df`` is already range-partitioned, such as when read from the table's own files.
        This skips the shuffle unless the table is partitioned by month.
        """
        folder = draft.new_folder(name)
        if not self.day:
            if self.order:
                df = (
                    df if in_ranges else df.repartitionByRange(*self.order)
                ).sortWithinPartitions(*self.order)
            write_parquet(df, folder, file_rows=self.file_rows)
            return [folder]
        with_month_df = derive(df, _month=month_of(self.day))
        row_counts = dict(aggregate(with_month_df, ["_month"], n="count(*)").collect())
        partition_by_month = self._partitions(row_counts)
        if not (partition_names := sorted(set(partition_by_month.values()))):
            return []
        lookup_df = create_small_table(
            draft.spark,
            partition_by_month.items(),
            f"_month int, {_PARTITION_COLUMN} string",
        ).hint("broadcast")
        num_tasks = max(
            min(len(partition_names), get_shuffle_partitions(draft.spark)),
            math.ceil(sum(row_counts.values()) / self.file_rows),
        )
        partitioned_df = (
            with_month_df.join(lookup_df, "_month")
            .drop("_month")
            .repartitionByRange(num_tasks, _PARTITION_COLUMN, *self.order)
        )
        write_parquet(
            partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *self.order),
            folder,
            _PARTITION_COLUMN,
            self.file_rows,
        )
        return [
            f"{folder}/{_PARTITION_COLUMN}={partition}" for partition in partition_names
        ]

    def rearrange(
        self, draft: Transaction, name: str, paths: Iterable[str] | None = None
    ) -> None:
        """Rewrite the given table folders (all by default) using this layout."""
        paths_to_rewrite = set(draft.folders(name) if paths is None else paths)
        df = (
            draft.read(name)
            if paths is None
            else draft.read_places(name, sorted(paths_to_rewrite))
        )
        unaffected_paths = [
            path for path in draft.folders(name) if path not in paths_to_rewrite
        ]
        draft.rearrange(
            name,
            unaffected_paths + self.write_files(draft, name, df),
            df.schema,
            asdict(self),
        )

    def _partitions(self, row_counts: dict[int, int]) -> dict[int, str]:
        groups, remaining_capacity = [], -1
        for month, count in sorted(row_counts.items()):
            if count > remaining_capacity:
                groups.append([])
                remaining_capacity = self.shared_rows
            groups[-1].append(month)
            remaining_capacity -= count
        partition_by_month = {}
        for group in groups:
            is_sparse = 2 * sum(map(row_counts.get, group)) < self.shared_rows
            partition_by_month |= dict.fromkeys(
                group,
                f"{format_month(group[0])}_{format_month(group[-1])}{_SPARSE_MARKER if is_sparse else ''}",
            )
        return partition_by_month


def compact(draft: Transaction, name: str, keep: int = 0, above: int = 0) -> None:
    """Compact all but the ``keep`` largest folders of a table when the folder count exceeds ``above``.

    Tables partitioned by month are compacted per month, so months with no new data are not rewritten.
    Sparse partitions are merged across months.
    """
    layout = Layout().unless_set(draft, name)
    max_folders = max(above, keep + 1)
    if draft.has_upserts(name) or not (layout.order or layout.day):
        if len(draft.folders(name)) > max_folders:
            draft.compact(name, keep)
        return
    paths_by_month = defaultdict(list)
    for path in draft.folders(name):
        for month in _parse_partition_months(path) or [None]:
            paths_by_month[month].append(path)
    sparse_paths = [
        path for path in draft.folders(name) if path.endswith(_SPARSE_MARKER)
    ]
    fragmented_groups = [
        paths
        for paths in (*paths_by_month.values(), sparse_paths)
        if len(paths) > max_folders
    ]
    sizes = {
        path: StoragePath(draft.spark, path).size()
        for path in set().union(*fragmented_groups)
    }
    paths_to_compact = {
        path
        for paths in fragmented_groups
        for path in sorted(paths, key=sizes.get, reverse=True)[keep:]
    }
    if layout.day and paths_by_month[None] and not keep:
        # Files written before the table was partitioned may contain any month, so rewrite the whole table.
        layout.rearrange(draft, name)
    elif paths_to_compact:
        layout.rearrange(draft, name, paths_to_compact)
