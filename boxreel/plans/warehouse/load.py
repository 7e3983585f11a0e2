"""Load a staged delivery into the warehouse, one table at a time or all together.

Each load commits one new version after validation passes, so a failed run leaves the warehouse
unchanged and is safe to retry. If no ``warehouse`` is given, the load is a dry run against a
scratch branch of the warehouse tables in the staging store. With ``strict``, a key conflict or
an unparseable value raises ``LoadValidationError`` instead of being reported.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive
from boxreel.functions.sql import literal
from boxreel.plans.warehouse.children import (
    CHILD_LOADS,
    DISTRIBUTION_LOAD,
    EXPERT_REVIEW_LOAD,
    PERFORMANCE_LOAD,
    USER_REVIEW_LOAD,
    ChildLoad,
)
from boxreel.plans.warehouse.films import load_films
from boxreel.runtime import run_in_parallel, create_small_table
from boxreel.schemas import LISTING_FEED, MOVIE, WAREHOUSE_NAMES, WAREHOUSE_TABLES
from boxreel.sources.store import Transaction, Snapshot, Store

_SUMMARY_TABLE = "load_summary"
_SUMMARY_SCHEMA = """table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint,
    rows_after bigint, films bigint, value_sum decimal(38,2)"""
# The column whose sum serves as each table's control total.
_CONTROL_COLUMNS = {
    "performance": "production_budget",
    "distribution": "theatre_count",
    "user_reviews": "idvscore",
    "expert_reviews": "idvscore",
}


def open_warehouse(staging: Store, warehouse: str | None) -> Store:
    """Open the given warehouse, or branch the staging store's warehouse tables for a dry run."""
    return (
        Store(staging.spark, warehouse)
        if warehouse
        else staging.branch(WAREHOUSE_NAMES)
    )


def create_tables(draft: Transaction, afresh: bool = False) -> None:
    """Create any missing warehouse tables. With ``afresh``, recreate all of them as empty tables."""
    for table in WAREHOUSE_TABLES:
        if afresh or not draft.has(table.name):
            draft.create_empty(table.name, table.ddl)


def compute_control_totals(
    rows: DataFrame, name: str, film_key: Sequence[str] = ("movie_id",)
) -> DataFrame:
    """Return one reconciliation row with the table's row count, distinct film count and control column sum."""
    value_expr = f"CAST({_CONTROL_COLUMNS.get(name, 0)} AS decimal(18,2))"
    return aggregate(
        rows,
        [],
        table_name=literal(name),
        row_count="count(*)",
        films=f"count(DISTINCT {', '.join(film_key)})",
        value_sum=f"CAST(coalesce(sum({value_expr}), 0) AS decimal(38,2))",
    )


def _build_summary_row(
    warehouse: Snapshot, name: str, inserted: int = 0, updated: int = 0
) -> tuple:
    _, row_count, film_count, value_sum = compute_control_totals(
        warehouse.read(name), name
    ).first()
    return (
        name,
        row_count - inserted,
        inserted,
        updated,
        row_count,
        film_count,
        value_sum,
    )


def _load_tables(
    draft: Transaction,
    staged_tables: dict[str, DataFrame],
    loads: Sequence[ChildLoad],
    strict: bool,
) -> DataFrame:
    """Run the loads and return their summary. Any listings load first so child rows can reference new films."""
    film_change_counts = {}
    if LISTING_FEED.table in staged_tables:
        changes = load_films(draft, staged_tables[LISTING_FEED.table], strict).changes
        film_change_counts = dict(changes.groupBy("status").count().collect())
    films = draft.read(MOVIE.name)

    def load_child(child: ChildLoad) -> tuple:
        inserted_df = child.load(draft, staged_tables[child.feed.table], films, strict)
        return _build_summary_row(draft, child.table.name, inserted_df.count())

    actions = [
        partial(_build_summary_row, draft, MOVIE.name, **film_change_counts),
        *(partial(load_child, load) for load in loads),
    ]
    return create_small_table(
        draft.spark, run_in_parallel(draft.spark, actions), _SUMMARY_SCHEMA
    )


def load_delivery(
    staging: Snapshot,
    warehouse: Store,
    loads: Sequence[ChildLoad] = CHILD_LOADS,
    with_listings: bool = True,
    strict: bool = False,
    from_empty: bool = False,
) -> DataFrame:
    """Run several loads in one transaction and return the ``load_summary`` committed with them.

    ``from_empty`` ignores existing warehouse data. If the latest version was already produced by
    loading the same files, such as on a retry after a failure just after the commit, nothing is
    written and the summary reports the current tables with no changes.
    """
    feed_tables = sorted(
        {load.feed.table for load in loads}
        | ({LISTING_FEED.table} if with_listings else set())
    )
    child_tables = [load.table.name for load in loads]
    load_signature = [
        staging.fingerprint(feed_tables),
        child_tables,
        strict,
        from_empty,
    ]
    if warehouse.notes.get("loaded") == [warehouse.version, *load_signature]:
        actions = [
            partial(_build_summary_row, warehouse, name)
            for name in (MOVIE.name, *child_tables)
        ]
        return create_small_table(
            warehouse.spark, run_in_parallel(warehouse.spark, actions), _SUMMARY_SCHEMA
        )
    with warehouse.new_version() as draft:
        create_tables(draft, afresh=from_empty)
        draft.write(
            _SUMMARY_TABLE,
            _load_tables(draft, staging.read_by_name(feed_tables), loads, strict),
        )
        draft.notes["loaded"] = [draft.version, *load_signature]
    return warehouse.read(_SUMMARY_TABLE)


def load_warehouse(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a full delivery into the five warehouse tables and return a per-table change summary."""
    staging_store = Store(spark, staging)
    return load_delivery(
        staging_store, open_warehouse(staging_store, warehouse), strict=strict
    )


def load_movie(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the staged listings by url and return every film with its load ``status``.

    Existing films keep their ids. Listings that would violate a unique key are quarantined.
    """
    staging_store = Store(spark, staging)
    with open_warehouse(staging_store, warehouse).new_version() as draft:
        result = load_films(draft, staging_store.read(LISTING_FEED.table), strict)
    statuses = result.changes.select("movie_id", "status")
    return result.films.join(statuses, "movie_id", "left").fillna(
        {"status": "unchanged"}
    )


def _load_child(
    child: ChildLoad, staging_store: Store, warehouse: str | None, strict: bool
) -> DataFrame:
    """Load one child table and return all its rows, with ``is_new`` marking the inserted ones."""
    with open_warehouse(staging_store, warehouse).new_version() as draft:
        staged_df, films, existing_df = run_in_parallel(
            draft.spark,
            [
                lambda: staging_store.read(child.feed.table),
                lambda: draft.read(MOVIE.name, if_absent=MOVIE.ddl),
                lambda: draft.read(child.table.name, if_absent=child.table.ddl),
            ],
        )
        inserted_df = child.load(draft, staged_df, films, strict)
    return derive(inserted_df, is_new="true").unionByName(
        derive(existing_df, is_new="false"), allowMissingColumns=True
    )


def load_performance(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert budget and revenue for the films that lack them, from reports dated ``dd/MM/yyyy``."""
    return _load_child(PERFORMANCE_LOAD, Store(spark, staging), warehouse, strict)


def load_distribution(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert opening revenue, theatre count and run length for the films that lack them."""
    return _load_child(DISTRIBUTION_LOAD, Store(spark, staging), warehouse, strict)


def load_user_reviews(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new user reviews, deduplicating by film, reviewer and date and keeping the lowest score."""
    return _load_child(USER_REVIEW_LOAD, Store(spark, staging), warehouse, strict)


def load_expert_reviews(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new critic reviews, deduplicating by film, critic and date and keeping the lowest score."""
    return _load_child(EXPERT_REVIEW_LOAD, Store(spark, staging), warehouse, strict)
