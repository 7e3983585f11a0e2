"""Reconcile a delivery against the warehouse. Loads never update stored values, so they ignore these mismatches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, union_labelled
from boxreel.functions.sql import literal, stack_rows
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.plans.warehouse.children import CHILD_LOADS, ChildLoad
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import MOVIE
from boxreel.sources.layout import materialize_with_months
from boxreel.sources.store import Snapshot, Store


def _figures(load: ChildLoad, value: str) -> str:
    """Build a SQL generator expression that unpivots a load's numeric columns into ``column_name`` and ``value``."""
    name_value_pairs = [
        (literal(name), f"CAST({name} AS decimal(14,2))") for name in load.figures
    ]
    return stack_rows(name_value_pairs, f"column_name, {value}")


def unpivot_stored_values(load: ChildLoad, rows: DataFrame) -> DataFrame:
    """Unpivot the target table's numeric columns into rows of key, ``row_id``, ``column_name``, ``stored_value``."""
    return rows.selectExpr(
        *load.key, f"{load.row_id} AS row_id", _figures(load, "stored_value")
    )


def compared_cells(
    load: ChildLoad, delivery: Snapshot, warehouse: Snapshot
) -> DataFrame:
    """Join stored values to the distinct delivered values for the same key and column, with staged row counts."""
    valid_rows = load.resolve(
        delivery.read(load.feed.table), warehouse.read(MOVIE.name)
    ).where("reason IS NULL")
    unpivoted = valid_rows.selectExpr(
        *load.key, _figures(load, "delivered_value")
    ).where("delivered_value IS NOT NULL")
    value_counts = aggregate(unpivoted, unpivoted.columns, staged_rows="count(*)")
    date_column = load.layout.day
    delivered, months = (
        materialize_with_months(value_counts, date_column)
        if date_column
        else (materialize(value_counts), ())
    )
    stored = unpivot_stored_values(
        load, prefilter_by_keys(load.stored_in(warehouse, months), delivered, load.key)
    )
    joined = join_skewed(delivered, stored, [*load.key, "column_name"])
    return joined.select(
        "row_id",
        "movie_id",
        "column_name",
        "stored_value",
        "delivered_value",
        "staged_rows",
    )


def reconcile_delivery(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """List mismatches between stored and delivered numeric values, with the staged row count for each.

    Missing and unparseable delivered values are ignored. Only ``delivery_differences`` is written.
    ``warehouse`` defaults to ``staging``.
    """
    delivery = Store(spark, staging)
    stored = Store(spark, warehouse or staging)
    comparisons = run_in_parallel(
        spark, [partial(compared_cells, load, delivery, stored) for load in CHILD_LOADS]
    )
    combined = union_labelled(
        "table_name",
        {load.table.name: df for load, df in zip(CHILD_LOADS, comparisons)},
    )
    differences = combined.where("NOT stored_value <=> delivered_value")
    return (
        Store(spark, output)
        .publish({"delivery_differences": differences})
        .read("delivery_differences")
    )
