"""An archive of both review tables, partitioned by calendar month, with an index of the partitions.

Loading a delivery reads only the partitions it has reviews for, and appends files only to those with new
rows. The index is committed in the same transaction as the data, so the two are always consistent.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.functions.sql import literal
from boxreel.operators.changes import get_next_id
from boxreel.plans.warehouse.children import (
    EXPERT_REVIEW_LOAD,
    USER_REVIEW_LOAD,
    ChildLoad,
)
from boxreel.runtime import run_in_parallel
from boxreel.schemas import MOVIE
from boxreel.sources.layout import materialize_with_months, parse_month
from boxreel.sources.store import Transaction, Store

INDEX_TABLE = "review_index"

_LOADS_BY_TABLE = {
    load.table.name: load for load in (USER_REVIEW_LOAD, EXPERT_REVIEW_LOAD)
}
_STATS_COLUMNS = ("films", "first_date", "last_date", "scored_rows", "score_sum")


def _aggregate_by_month(
    load: ChildLoad, reviews: DataFrame, **figures: str
) -> DataFrame:
    return aggregate(
        derive(reviews, month=f"date_format({load.date_column}, 'yyyy-MM')"),
        ["month"],
        **figures,
    )


def _compute_monthly_stats(load: ChildLoad, reviews: DataFrame) -> DataFrame:
    return _aggregate_by_month(
        load,
        reviews,
        rows="count(*)",
        films="count(DISTINCT movie_id)",
        first_date=f"min({load.date_column})",
        last_date=f"max({load.date_column})",
        scored_rows="count(idvscore)",
        score_sum="nvl(sum(idvscore), 0)",
    )


def _build_index_rows(
    load: ChildLoad, months: DataFrame, inserted: str = "0L"
) -> DataFrame:
    return project(
        months,
        table_name=literal(load.table.name),
        month="month",
        status=f"CASE {inserted} WHEN 0 THEN 'unchanged' WHEN rows THEN 'created' ELSE 'extended' END",
        rows_before=f"rows - {inserted}",
        rows_inserted=inserted,
        **{column: column for column in _STATS_COLUMNS},
    )


def build_review_archive(
    spark: SparkSession, warehouse: str, archive: str | None = None
) -> DataFrame:
    """Overwrite the archive with an exact copy of all stored reviews, partitioned by month, and return the index."""
    source = Store(spark, warehouse)
    target = Store(spark, archive)

    def archive_table(draft: Transaction, load: ChildLoad) -> DataFrame:
        table_name = load.table.name
        reviews = source.read(load.table.name)
        replace(load.layout, shared_rows=0).write(draft, table_name, reviews)
        draft.facts(table_name)["next_id"] = get_next_id(reviews, load.id_column)
        return _build_index_rows(load, _compute_monthly_stats(load, reviews))

    with target.new_version() as draft:
        draft.write(
            INDEX_TABLE,
            union_all(
                run_in_parallel(
                    spark,
                    [
                        partial(archive_table, draft, load)
                        for load in _LOADS_BY_TABLE.values()
                    ],
                )
            ),
        )
    return target.read(INDEX_TABLE)


def _add_reviews(
    draft: Transaction, load: ChildLoad, staged: DataFrame, films: DataFrame
) -> DataFrame:
    """Load one table and return its index rows. Statistics are recomputed only for months with new rows."""
    insert_counts = _aggregate_by_month(
        load,
        load.load(draft, staged, films),
        inserted="count(*)",
        day=f"min({load.date_column})",
    )
    insert_counts, months = materialize_with_months(insert_counts, "day")
    updated_stats = _compute_monthly_stats(load, load.stored_in(draft, months)).join(
        insert_counts, "month"
    )
    unchanged_stats = (
        draft.read(INDEX_TABLE)
        .where(f"table_name = {literal(load.table.name)}")
        .join(insert_counts, "month", "anti")
    )
    unchanged_index = _build_index_rows(
        load, derive(unchanged_stats, rows="rows_before + rows_inserted")
    )
    return _build_index_rows(load, updated_stats, "inserted").union(unchanged_index)


def add_to_review_archive(
    spark: SparkSession, staging: str, archive: str, warehouse: str | None = None
) -> DataFrame:
    """Append a delivery's new reviews to an archive and return the index with per-month insert counts.

    Films are looked up in ``warehouse``, which defaults to ``staging``. Rejected rows are quarantined
    as in any other load. Rerunning the last delivery writes nothing and returns the same index.
    """
    delivery = Store(spark, staging)
    film_store = Store(spark, warehouse or staging)
    target = Store(spark, archive)
    if not target.has(INDEX_TABLE):
        raise FileNotFoundError(
            f"There is no review archive in {archive}. Build it first."
        )
    input_fingerprints = [
        delivery.fingerprint(load.feed.table for load in _LOADS_BY_TABLE.values()),
        film_store.fingerprint([MOVIE.name]),
    ]
    if target.notes.get("added") != [target.version, *input_fingerprints]:
        with target.new_version() as draft:
            add_reviews = partial(
                _add_reviews, draft, films=film_store.read(MOVIE.name)
            )
            steps = [
                partial(add_reviews, load, delivery.read(load.feed.table))
                for load in _LOADS_BY_TABLE.values()
            ]
            draft.write(INDEX_TABLE, union_all(run_in_parallel(spark, steps)))
            draft.notes["added"] = [draft.version, *input_fingerprints]
    return target.read(INDEX_TABLE)


def read_archive_month(
    spark: SparkSession, archive: str, table: str, month: str
) -> DataFrame:
    """Read one month (yyyy-MM) of ``user_reviews`` or ``expert_reviews``, pruning all other partitions."""
    if table not in _LOADS_BY_TABLE:
        raise ValueError(
            f"An archive has no table '{table}', only {' and '.join(_LOADS_BY_TABLE)}."
        )
    return _LOADS_BY_TABLE[table].stored_in(Store(spark, archive), [parse_month(month)])


def monthly_review_archive(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Build the archive from the warehouse if it does not exist, append a delivery and return the index."""
    target = Store(spark, archive)
    if not target.has(INDEX_TABLE):
        build_review_archive(spark, warehouse or staging, target.path)
    return add_to_review_archive(spark, staging, target.path, warehouse)
