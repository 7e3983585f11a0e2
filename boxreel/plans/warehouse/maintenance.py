"""Table maintenance jobs: id remapping, deletes and data repairs.

Each job writes new versions of the tables it changes to ``output``. Pass the input directory as the
output to update in place; earlier versions keep their files. Only files with changed rows are
rewritten. A separate output directory references the input's unchanged files, so it depends on the input.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.dates import month_name
from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.functions.numbers import to_decimal
from boxreel.operators.changes import count_children, remap_ids
from boxreel.operators.constraints import Table, enforce
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.operators.ordering import with_row_numbers
from boxreel.runtime import (
    run_in_parallel,
    materialize,
    materialize_and_measure,
    create_small_table,
)
from boxreel.schemas import (
    CHILD_TABLES,
    LAYOUTS,
    MOVIE,
    SALES_FEED,
    WAREHOUSE_NAMES,
    WAREHOUSE_TABLES,
    WIDE_REVIEWS,
)
from boxreel.sources.rewrite import AffectedFiles, build_id_filter
from boxreel.sources.store import Transaction, Store

ID_MAP = Table(
    "movie_id_map",
    {"old_id": "bigint", "new_id": "bigint"},
    primary_key=("old_id",),
    unique=(("new_id",),),
    not_null=("new_id",),
)
REPAIRED_REVIEWS = Table(
    "expert_reviews_small",
    {
        "id": "bigint",
        "url": "string",
        "reviewer": "string",
        "rev": "string",
        "idvscore": "decimal(5,2)",
        "datep": "date",
    },
    primary_key=("id",),
    not_null=("idvscore",),
)
# Maps each child table to its row count column in the report.
_CHILD_COUNT_COLUMNS = {
    "performance": "performance_rows",
    "distribution": "distribution_rows",
    "user_reviews": "user_review_rows",
    "expert_reviews": "expert_review_rows",
}


def _remap_film_ids(
    draft: Transaction, table: Table, moves: DataFrame, films: DataFrame, sweep: bool
) -> None:
    """Apply the id mapping ``moves`` to one table and quarantine its orphans. ``films`` holds the original ids."""
    existing_df = draft.read(table.name)
    candidate_ids = (
        existing_df.select("movie_id").distinct()
        if sweep
        else project(moves, movie_id="new_id")
    )
    orphan_ids = candidate_ids.join(
        films if sweep else prefilter_by_keys(films, candidate_ids, ["movie_id"]),
        "movie_id",
        "anti",
    )
    orphan_ids, metrics = materialize_and_measure(
        orphan_ids if table.foreign_key else orphan_ids.limit(0), strays="count(*)"
    )
    affected_ids = orphan_ids.union(moves.select("old_id"))
    affected_files = AffectedFiles(
        draft, table.name, build_id_filter(affected_ids, "movie_id")
    )

    orphans_df = existing_df.limit(0)
    valid_df = affected_files.rows
    if metrics["strays"]:
        orphans_df, valid_df = (
            join_skewed(affected_files.rows, orphan_ids, ["movie_id"], how)
            for how in ("semi", "anti")
        )
    draft.write(f"{table.name}_orphans", orphans_df.select(existing_df.columns))
    if affected_files.found:
        remapped_df = remap_ids(valid_df, moves, "movie_id").select(existing_df.columns)
        is_keyed_by_film = table.primary_key == ("movie_id",)
        remapped_df = affected_files.replace(
            remapped_df,
            LAYOUTS[table.name],
            [] if is_keyed_by_film else ["next_id"],
            new_keys=True,
        )
        # Validate only the key constraints that the new ids could violate.
        parent_df = draft.read(MOVIE.name) if table.foreign_key and sweep else None
        enforce(
            replace(table, unique=()),
            remapped_df,
            affected_files.other_rows if is_keyed_by_film else None,
            parent_df,
        )


def change_film_ids(
    warehouse: Store, output: Store, id_mapping: DataFrame, sweep: bool = True
) -> None:
    """Atomically apply a one-to-one (old_id, new_id) mapping to all five tables.

    Unmapped films keep their id. Child rows without a parent film are moved to ``<table>_orphans``.
    Finding them all requires a full scan of the film ids. Without ``sweep``, only orphans whose film id
    collides with a new id are moved, so a small mapping reads little data.
    """
    films = warehouse.read(MOVIE.name).select("movie_id")
    id_mapping = materialize(ID_MAP.conform(id_mapping))
    enforce(ID_MAP, id_mapping)
    with output.new_version() as draft:
        draft.share(warehouse, WAREHOUSE_NAMES)
        existing_ids = prefilter_by_keys(
            project(films, old_id="movie_id"), id_mapping, ["old_id"]
        )
        id_changes = draft.write(
            ID_MAP.name, id_mapping.join(existing_ids, "old_id", "semi")
        ).where("old_id != new_id")
        _remap_film_ids(draft, MOVIE, id_changes, films, sweep)
        run_in_parallel(
            draft.spark,
            [
                partial(_remap_film_ids, draft, table, id_changes, films, sweep)
                for table in CHILD_TABLES
            ],
        )


def change_film_id(
    spark: SparkSession, warehouse: str, old_id: int, new_id: int
) -> DataFrame:
    """Update one film's id in place in all five tables. Return the mapping, empty if the film does not exist."""
    store = Store(spark, warehouse)
    change_film_ids(
        store,
        store,
        create_small_table(spark, [(old_id, new_id)], ID_MAP.ddl),
        sweep=False,
    )
    return store.read(ID_MAP.name)


def cascade_key_update(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Renumber the films by release date in all five tables, and return every row's old and new film id."""
    source = Store(spark, warehouse)
    target = Store(spark, output)
    films = project(source.read(MOVIE.name), "reldate", old_id="movie_id")
    change_film_ids(
        source, target, with_row_numbers(films, "new_id", order=["reldate", "old_id"])
    )

    def select_ids(table: Table) -> DataFrame:
        (key,) = table.primary_key
        return project(
            target.read(table.name),
            "movie_id",
            own_id="bigint(NULL)" if key == "movie_id" else key,
        )

    row_ids = union_labelled(
        "table_name", {table.name: select_ids(table) for table in WAREHOUSE_TABLES}
    )
    old_ids = project(
        target.read(ID_MAP.name), movie_id="new_id", old_movie_id="old_id"
    )
    return join_skewed(row_ids, old_ids, ["movie_id"]).selectExpr(
        "table_name",
        "coalesce(own_id, old_movie_id) AS row_id",
        "old_movie_id",
        "movie_id",
    )


def restrict_delete(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    released_before: date = date(2005, 1, 1),
) -> DataFrame:
    """Delete unreferenced films released before the cutoff. Return each candidate's child row counts and outcome."""
    source = Store(spark, warehouse)
    source_tables = source.read_by_name(WAREHOUSE_NAMES)
    candidate_ids = (
        source_tables[MOVIE.name]
        .where(F.col("reldate") < released_before)
        .select("movie_id")
    )
    child_counts = count_children(
        candidate_ids,
        {column: source_tables[name] for name, column in _CHILD_COUNT_COLUMNS.items()},
        "movie_id",
    )
    report_df = materialize(
        derive(child_counts, deleted=f"{' + '.join(_CHILD_COUNT_COLUMNS.values())} = 0")
    )
    ids_to_delete = report_df.where("deleted").select("movie_id")
    with Store(spark, output).new_version() as draft:
        draft.share(source, [MOVIE.name])
        affected_files = AffectedFiles(
            draft, MOVIE.name, build_id_filter(ids_to_delete, "movie_id")
        )
        if affected_files.found:
            affected_files.replace(
                affected_files.rows.join(ids_to_delete, "movie_id", "anti"),
                LAYOUTS[MOVIE.name],
                ["next_id"],
            )
        draft.write("blocked_films", report_df.where("NOT deleted").drop("deleted"))
    return report_df


def purge_undated_sales(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Move box-office reports with a null date from the staging table to ``undated_sales``.

    Parquet stores null counts per column, so files without null dates are neither scanned nor rewritten.
    """
    target = Store(spark, output)
    with target.new_version() as draft:
        draft.share(Store(spark, staging), [SALES_FEED.table])
        affected_files = AffectedFiles(
            draft, SALES_FEED.table, lambda df: df.where("date_normalized IS NULL")
        )
        draft.write(
            "undated_sales", affected_files.rows.where("date_normalized IS NULL")
        )
        if affected_files.found:
            affected_files.replace(
                affected_files.rows.where("date_normalized IS NOT NULL")
            )
    retained_df = project(
        target.read(SALES_FEED.table), *SALES_FEED.columns, removed="false"
    )
    return retained_df.union(
        project(target.read("undated_sales"), *SALES_FEED.columns, removed="true")
    )


def repair_expert_reviews(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Project the wide critic export to a typed table with parsed dates, a sequential id and non-null scores.

    Scores that are null or cannot be cast default to 0; ``filled_scores`` lists those rows and
    ``filled_score_counts`` counts them.
    """
    wide_df = Store(spark, source).read(WIDE_REVIEWS)
    target = Store(spark, output)
    projected_df = project(
        wide_df, "url", "reviewer", "rev", "datep", given_score="idvscore"
    )
    typed_df = projected_df.withColumns(
        {"datep": month_name("datep"), "idvscore": to_decimal(F.col("given_score"), 5)}
    )
    numbered_df = with_row_numbers(typed_df, "id")
    repaired_df = REPAIRED_REVIEWS.conform(numbered_df.fillna({"idvscore": 0}))

    filled_scores = numbered_df.where("idvscore IS NULL").select("id", "given_score")
    filled_counts = aggregate(
        filled_scores,
        [],
        null_scores="count_if(given_score IS NULL)",
        unfit_scores="count(given_score)",
    )
    tables = {
        REPAIRED_REVIEWS.name: repaired_df,
        "filled_scores": filled_scores,
        "filled_score_counts": filled_counts,
    }
    with target.new_version() as draft:
        run_in_parallel(
            spark,
            [
                lambda: draft.write_all(tables),
                lambda: enforce(REPAIRED_REVIEWS, repaired_df),
            ],
        )
    return target.read(REPAIRED_REVIEWS.name)
