"""Row-level changes, expressed as transformations from one table version to the next."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.functions.sql import literal, quoted
from boxreel.operators.joins import join_skewed, prefilter_by_keys


def deduplicate_by_key(
    df: DataFrame, target: DataFrame, key: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key of ``df``, ordered by ``values`` (nulls last), with ``n_rows`` and ``is_stored``.

    Keys absent from ``target`` are those an INSERT ... ON CONFLICT DO NOTHING would add. One aggregation
    replaces a window and an anti-join, so hot keys are partially aggregated before the only shuffle.
    """
    if len(values) > 1:
        packed = (
            "struct("
            + ", ".join(f"{quoted(value)} IS NULL, {quoted(value)}" for value in values)
            + ")"
        )
        unpacked = {value: f"_values.{quoted(value)}" for value in values}
    else:
        # A single value column needs no struct, which keeps the aggregation hash-based.
        packed = quoted(values[0]) if values else "0"
        unpacked = dict.fromkeys(values, "_values")
    incoming = project(df, *key, _values=packed, is_stored="false")
    unioned = incoming.union(project(target, *key, _values="NULL", is_stored="true"))
    keys = aggregate(
        unioned,
        key,
        _values="min(_values)",
        n_rows="count_if(NOT is_stored)",
        is_stored="max(is_stored)",
    )
    return project(
        keys.where("n_rows > 0"),
        *key,
        **unpacked,
        n_rows="n_rows",
        is_stored="is_stored",
    )


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key. Matched rows are replaced in full, including by null values."""
    return (
        target.join(changes.select(*key), list(key), "anti")
        .select(*target.columns)
        .unionByName(changes)
    )


def compute_updated_totals(
    target: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the sums and counts in ``target`` and return the rows for the affected keys."""
    sums = {
        column: f"sum({quoted(column)})"
        for column in target.columns
        if column not in key
    }
    unioned = prefilter_by_keys(target, increments, key).unionByName(
        derive(increments, _is_new="true"), True
    )
    return (
        aggregate(unioned, key, **sums, _is_changed="max(_is_new)")
        .where("_is_changed")
        .drop("_is_changed")
    )


def get_next_id(df: DataFrame, column: str) -> int:
    """Return the smallest positive id greater than every existing id."""
    return max(df.agg(F.max(column)).first()[0] or 0, 0) + 1


def remap_ids(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Apply an (old_id, new_id) mapping to ``column`` in a single pass; ``is_mapped`` flags the matched rows."""
    lookup = project(mapping, **{column: "old_id"}, _new_id="new_id")
    remapped = join_skewed(df, lookup, [column], "left").withColumn(
        column, F.coalesce("_new_id", column)
    )
    return project(remapped, *df.columns, is_mapped="_new_id IS NOT NULL")


def count_children(
    parents: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Add a column for each table in ``children`` with the number of its rows that reference the parent."""
    references = union_labelled(
        "_child", {name: df.select(key) for name, df in children.items()}
    )
    counts = aggregate(
        references,
        [key],
        **{name: f"count_if(_child = {literal(name)})" for name in children},
    )
    return parents.join(counts, key, "left").fillna(0, list(children))
