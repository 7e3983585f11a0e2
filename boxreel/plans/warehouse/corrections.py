"""Apply a delivery's corrections to stored figures and scores, which the insert-only loads never update."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import (
    aggregate,
    derive,
    project,
    union_all,
    union_labelled,
)
from boxreel.functions.sql import literal
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.plans.quality.reconciliation import compared_cells, unpivot_stored_values
from boxreel.plans.warehouse.children import CHILD_LOADS, ChildLoad
from boxreel.plans.warehouse.load import open_warehouse
from boxreel.runtime import run_in_parallel, materialize, materialize_and_measure
from boxreel.schemas import LAYOUTS
from boxreel.sources.rewrite import AffectedFiles, build_id_filter
from boxreel.sources.store import Transaction, Store

DECISIONS = "correction_decisions"
AUDIT_LOG = "correction_log"
DISPUTES = "disputed_cells"

_CELL_KEY = ["row_id", "movie_id", "column_name"]


def _classify_corrections(comparisons: DataFrame) -> DataFrame:
    cells = aggregate(
        comparisons,
        [*_CELL_KEY, "stored_value"],
        value="min(delivered_value)",
        candidates="count(*)",
    )
    return project(
        cells.where("candidates > 1 OR NOT value <=> stored_value"),
        *_CELL_KEY,
        action="CASE WHEN candidates > 1 THEN 'disputed' WHEN stored_value IS NULL THEN 'filled' ELSE 'corrected' END",
        old_value="stored_value",
        new_value="IF(candidates > 1, stored_value, value)",
        candidates="candidates",
    )


def _write_corrections(draft: Transaction, load: ChildLoad, changes: DataFrame) -> None:
    pivot_exprs = {
        f"_{name}": f"max(IF(column_name = {literal(name)}, new_value, NULL))"
        for name in load.figures
    }
    row_updates = materialize(
        aggregate(
            derive(changes, **{load.row_id: "row_id"}), [load.row_id], **pivot_exprs
        )
    )
    affected_files = AffectedFiles(
        draft, load.table.name, build_id_filter(row_updates, load.row_id)
    )
    column_types = dict(affected_files.rows.dtypes)
    update_exprs = {
        name: f"nvl(CAST(_{name} AS {column_types[name]}), {name})"
        for name in load.figures
    }
    corrected = derive(
        affected_files.rows.join(row_updates, load.row_id, "left"), **update_exprs
    ).select(*column_types)
    affected_files.replace(
        corrected, LAYOUTS[load.table.name], unchanged_facts=["next_id"]
    )


def _correct_table(
    draft: Transaction, load: ChildLoad, delivery: Store
) -> tuple[DataFrame, DataFrame]:
    """Apply corrections to one table. Return the per-cell decisions and the candidate values for disputed cells."""
    comparisons = materialize(compared_cells(load, delivery, draft))
    decisions, metrics = materialize_and_measure(
        _classify_corrections(comparisons), changes="count_if(action != 'disputed')"
    )
    if metrics["changes"]:
        _write_corrections(draft, load, decisions.where("action != 'disputed'"))
    return decisions, join_skewed(
        comparisons, decisions.where("action = 'disputed'").select(_CELL_KEY), _CELL_KEY
    )


def _with_published_values(warehouse: Store, load: ChildLoad) -> DataFrame:
    decisions = warehouse.read(DECISIONS).where(
        f"table_name = {literal(load.table.name)}"
    )
    rows = prefilter_by_keys(
        warehouse.read(load.table.name),
        project(decisions, **{load.row_id: "row_id"}),
        [load.row_id],
    )
    published = project(
        unpivot_stored_values(load, rows), *_CELL_KEY, new_value="stored_value"
    )
    return (
        decisions.drop("new_value").join(published, _CELL_KEY).select(decisions.columns)
    )


def apply_corrections(
    spark: SparkSession, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Update each stored figure or score that has a single value in the delivery, and return the affected cells.

    Null cells are marked ``filled`` and others ``corrected``. A cell with conflicting values in the delivery is
    ``disputed`` and left unchanged; ``disputed_cells`` lists its candidates. Missing and unparseable values never
    overwrite stored ones, and no rows are inserted or deleted. Changed cells are appended to ``correction_log``.

    Only files containing a changed row are rewritten, and all tables are committed atomically. Repeating
    the last run changes and logs nothing. Without a ``warehouse`` this is a dry run.
    """
    delivery = Store(spark, staging)
    target = open_warehouse(delivery, warehouse)
    input_fingerprint = delivery.fingerprint({load.feed.table for load in CHILD_LOADS})
    if target.notes.get("corrected") != [target.version, input_fingerprint]:
        with target.new_version() as draft:
            results = run_in_parallel(
                spark,
                [
                    partial(_correct_table, draft, load, delivery)
                    for load in CHILD_LOADS
                ],
            )
            table_names = [load.table.name for load in CHILD_LOADS]
            decisions, disputes = (
                union_labelled("table_name", dict(zip(table_names, dfs)))
                for dfs in zip(*results)
            )
            changes = decisions.where("action != 'disputed'").drop("candidates")
            write_audit_log = partial(
                draft.write,
                AUDIT_LOG,
                derive(changes, version=str(draft.version)),
                append=True,
            )
            run_in_parallel(
                spark,
                [
                    write_audit_log,
                    partial(
                        draft.write_all, {DECISIONS: decisions, DISPUTES: disputes}
                    ),
                ],
            )
            draft.notes["corrected"] = [draft.version, input_fingerprint]
    return union_all(_with_published_values(target, load) for load in CHILD_LOADS)
