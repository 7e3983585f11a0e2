"""Skew-aware joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import quoted
from boxreel.runtime import is_broadcastable, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 16
_SPLITS_PER_PARTITION = 4
# Sized for a false positive rate of about 1% at ten million keys.
_BLOOM_WORDS = 1 << 21


def _hash_bucket_sql(key_columns: Sequence[str], num_buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(map(quoted, key_columns))}), {num_buckets})"


@dataclass(frozen=True)
class KeySpread:
    """The number of salt values to use for each hot key. By default, no keys are split.

    Keys are counted in a fixed number of hash buckets, so measuring skew takes one scan of the key
    columns and collects a histogram whose size does not depend on the data.
    """

    slots: int = 1
    pieces_by_slot: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, rows: DataFrame, key_columns: Sequence[str], weight: str = "1"
    ) -> "KeySpread":
        """Measure key skew. ``weight`` is a SQL expression for the processing cost of one row."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_buckets = num_partitions * _BUCKETS_PER_PARTITION
        histogram = aggregate(
            derive(rows, _slot=_hash_bucket_sql(key_columns, num_buckets)),
            ["_slot"],
            load=f"sum(double({weight}))",
        )
        bucket_loads = dict(histogram.collect())
        target_load = sum(bucket_loads.values()) / (
            num_partitions * _SPLITS_PER_PARTITION
        )
        return cls(
            num_buckets,
            {
                bucket: math.ceil(load / target_load)
                for bucket, load in bucket_loads.items()
                if load > 2 * target_load
            },
        )

    def salted(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Add ``_salt``, assigning each row one of its key's salt values."""
        # Hash the partition ID to spread exact duplicates too. Exclude floats: a retried task may round
        # them differently, and a row whose salt changed would be lost or duplicated.
        stable_columns = [
            quoted(name)
            for name, dtype in rows.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *stable_columns])})"
        return derive(rows, _salt=f"int(pmod({row_hash}, {self._pieces(key_columns)}))")

    def repeated(self, lookup: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Replicate each lookup row once per ``_salt`` value of its key."""
        return derive(
            lookup, _salt=f"explode(sequence(0, {self._pieces(key_columns)} - 1))"
        )

    def _pieces(self, key_columns: Sequence[str]) -> str:
        entries = ", ".join(
            f"{bucket}L, {num_salts}"
            for bucket, num_salts in self.pieces_by_slot.items()
        )
        return (
            f"coalesce(try_element_at(map({entries}), {_hash_bucket_sql(key_columns, self.slots)}), 1)"
            if entries
            else "1"
        )


def apply_bloom_filter(
    table: DataFrame, keys_df: DataFrame, key_columns: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows of ``table`` that pass a Bloom filter built from ``keys_df``, or fail it if ``how`` is anti.

    Each key sets a few bits of one word. The filter is stored as a table of nonzero words, so it has at
    most ``_BLOOM_WORDS`` rows regardless of key count. More keys only raise the false positive rate.
    """
    cast_keys = ", ".join(
        f"try_cast({quoted(name)} AS {dtype})"
        for name, dtype in table.select(*key_columns).dtypes
    )
    word_index = f"pmod(xxhash64({cast_keys}), {_BLOOM_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({cast_keys}), {shift}) & 63))"
        for shift in (34, 40, 46, 52)
    )
    bloom_df = aggregate(
        project(keys_df, _word=word_index, _bits=bitmask),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    return table.join(
        bloom_df.hint("broadcast"),
        F.expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"),
        how,
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return all rows of ``table`` whose key occurs in ``keys_df``, possibly along with unmatched rows.

    A large table is filtered during the scan, using a semi join or, if the keys are too large to
    broadcast, a Bloom filter. The downstream shuffle is then roughly proportional to ``keys_df``.
    """
    if is_broadcastable(table):
        return table
    if not is_broadcastable(keys_df.select(*key_columns)):
        return apply_bloom_filter(table, keys_df, key_columns)
    return table.join(keys_df.select(*key_columns), list(key_columns), "semi").select(
        *table.columns
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: KeySpread | None = None,
) -> DataFrame:
    """Equi-join ``rows``, which may have hot keys, to ``lookup``. ``how`` is inner, left, semi or anti.

    If either side is within the broadcast threshold, the other is not shuffled. Otherwise the hot
    keys are salted, and only their ``lookup`` rows are replicated. Pass ``spread`` to reuse a
    skew measurement of the same keys.
    """
    on = list(on)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted join cannot be of type '{how}'.")
    if spread is None and is_broadcastable(lookup):
        return rows.join(lookup, on, how)
    if spread is None and is_broadcastable(rows):
        return rows.join(
            lookup if how == "inner" else prefilter_by_keys(lookup, rows, on), on, how
        )
    spread = spread or KeySpread.measure(rows, on)
    if not spread.pieces_by_slot:
        return rows.join(lookup, on, how)
    if rows.select(on).dtypes != lookup.select(on).dtypes:
        raise TypeError(
            f"The key {on} must have the same types on both sides to hash alike."
        )
    return (
        spread.salted(rows, on)
        .join(spread.repeated(lookup, on), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join materialized ``rows`` using ``join_skewed``. Rows rejected by a Bloom filter skip the shuffle."""
    if is_broadcastable(lookup) or is_broadcastable(rows):
        return join_skewed(rows, lookup, on, "left")
    candidates_df, unmatched_df = (
        apply_bloom_filter(rows, lookup, on, how) for how in ("semi", "anti")
    )
    joined_df = join_skewed(
        candidates_df, lookup, on, "left", KeySpread.measure(rows, on)
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins materialized ``rows`` to a lookup, as ``join_skewed`` would.

    If ``rows`` is large, it is salted, repartitioned and sorted once, then cached, so each join shuffles
    only its lookup. Lost cache partitions are recomputed from the materialized rows.
    """
    if is_broadcastable(rows):
        yield lambda lookup: rows.join(lookup, list(on))
        return
    spread = KeySpread.measure(rows, on)
    join_keys = [*on, "_salt"]
    partitioned_df = spread.salted(rows, on).repartition(
        get_shuffle_partitions(rows.sparkSession), *join_keys
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda lookup: partitioned_df.join(
            spread.repeated(lookup, on), join_keys
        ).drop("_salt")
    finally:
        partitioned_df.unpersist()


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's columns from ``summary``, which has one row per group."""
    if by:
        return join_skewed(rows, summary, by)
    (summary_row,) = summary.collect()
    return rows.withColumns(
        {
            column.name: F.lit(summary_row[column.name]).cast(column.dataType)
            for column in summary.schema
        }
    )
