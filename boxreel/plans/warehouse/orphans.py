"""Reprocess reports and reviews that were quarantined because they had no exact film match."""

import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.functions.sql import array_of, literal
from boxreel.operators.joins import join_skewed
from boxreel.plans.quality.matching import fuzzy_match_films
from boxreel.plans.warehouse.children import CHILD_LOADS, ChildLoad
from boxreel.plans.warehouse.load import open_warehouse
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import MOVIE
from boxreel.sources.store import Transaction, Snapshot, Store

RECOVERED_TABLE = "recovered_rows"

_IS_ORPHAN = "reason IN ('unknown_film', 'unmatched', 'ambiguous')"
# Strip surrounding spaces, the query string and trailing slashes, then lowercase ASCII letters.
_NORMALIZED_URL = f"""translate(trim(TRAILING '/' FROM substring_index(trim(url), '?', 1)),
    '{string.ascii_uppercase}', '{string.ascii_lowercase}')"""
_MATCH_AGGREGATES = {"movie_id": "min(movie_id)", "films": "count(*)"}


def _match_films(natural_keys: DataFrame, films: DataFrame, max_days: int) -> DataFrame:
    """Return the match count (``films``) and lowest ``movie_id`` for each url, or title and date, that has a match."""
    if "url" in natural_keys.columns:
        films_by_url = aggregate(
            derive(films, bare=_NORMALIZED_URL).where("bare != ''"),
            ["bare"],
            **_MATCH_AGGREGATES,
        )
        return join_skewed(
            derive(natural_keys, bare=_NORMALIZED_URL), films_by_url, ["bare"]
        ).drop("bare")
    fuzzy_matches = fuzzy_match_films(
        project(natural_keys, "title", day="reldate"), films, max_days
    )
    return aggregate(
        project(fuzzy_matches, "movie_id", title="sales_title", reldate="sales_date"),
        natural_keys.columns,
        **_MATCH_AGGREGATES,
    )


def _format_recovered_rows(load: ChildLoad, inserted: DataFrame) -> DataFrame:
    reviewer_expr, date_expr = load.key[1:] or ("string(NULL)", "date(NULL)")
    return project(
        inserted,
        table_name=literal(load.table.name),
        movie_id="movie_id",
        reviewer=reviewer_expr,
        review_date=date_expr,
        figures=array_of(f"CAST({name} AS decimal(14,2))" for name in load.figures),
    )


def _replay(
    draft: Transaction, load: ChildLoad, quarantine: Snapshot, max_days: int
) -> tuple[DataFrame, DataFrame]:
    """Reprocess one table's orphans. Return the inserted rows and the rows that remain quarantined."""
    quarantined_df = quarantine.read(
        load.quarantine, if_absent=f"{load.feed.ddl}, reason string"
    )
    orphans_df = quarantined_df.where(_IS_ORPHAN).drop("reason")
    films = draft.read(MOVIE.name)
    matches = materialize(
        _match_films(
            load.typed(orphans_df).select(*load.film).distinct(), films, max_days
        )
    )
    unique_matches = matches.where("films = 1").drop("films")
    log_table = f"{load.table.name}_resolutions"
    draft.write(
        log_table,
        (
            unique_matches.subtract(draft.read(log_table))
            if draft.has(log_table)
            else unique_matches
        ),
        append=True,
    )

    # Include ambiguous keys in the lookup with a null id, to distinguish them from unmatched keys.
    joined_df = load.resolve(
        orphans_df,
        unique_matches.unionByName(matches.where("films > 1").select(*load.film), True),
    )
    reason_expr = "CASE WHEN reason IS NOT NULL THEN 'unmatched' WHEN movie_id IS NULL THEN 'ambiguous' END"
    joined_df, months = load.set_aside(
        derive(joined_df, reason=reason_expr), "reason IS NOT NULL"
    )
    inserted_df = load.insert(
        draft, joined_df.where("reason IS NULL"), months, films, keep_reports=True
    )
    unresolved_df = joined_df.where("reason IS NOT NULL").select("staged.*", "reason")
    return _format_recovered_rows(load, inserted_df), quarantined_df.where(
        f"NOT ({_IS_ORPHAN})"
    ).unionByName(unresolved_df)


def _recover_orphans(quarantine: Store, warehouse: Store, max_days: int) -> DataFrame:
    with warehouse.new_version() as draft:
        actions = [
            partial(_replay, draft, load, quarantine, max_days) for load in CHILD_LOADS
        ]
        inserted_dfs, quarantined_dfs = zip(*run_in_parallel(draft.spark, actions))
        quarantine_tables = {
            load.quarantine: df for load, df in zip(CHILD_LOADS, quarantined_dfs)
        }
        draft.write_all(
            {
                RECOVERED_TABLE: union_all(inserted_dfs),
                **(quarantine_tables if quarantine is warehouse else {}),
            }
        )
    if quarantine is not warehouse:
        quarantine.publish(quarantine_tables)
    return warehouse.read(RECOVERED_TABLE)


def replay_quarantine(
    spark: SparkSession,
    warehouse: str,
    quarantine: str | None = None,
    max_days: int = 14,
) -> DataFrame:
    """Load quarantined orphans that are otherwise valid and match exactly one film. Return the inserted rows.

    Reviews match on url, ignoring surrounding spaces, query string, trailing slashes and case. Reports
    match the films suggested by ``sales_near_matches``. ``<table>_resolutions`` logs the film that each url,
    or title and date, resolved to. Other orphans remain quarantined as ``unmatched`` or ``ambiguous``
    and are retried on the next run. Existing rows are never updated. By default, the quarantine tables
    are read from the warehouse, where the loads write them.
    """
    target = Store(spark, warehouse)
    quarantine_store = Store(spark, quarantine or warehouse)
    return _recover_orphans(
        target if quarantine_store.is_at(target) else quarantine_store, target, max_days
    )


def recover_orphan_rows(
    spark: SparkSession, staging: str, warehouse: str | None = None, max_days: int = 14
) -> DataFrame:
    """Load staged sales and reviews, then ``replay_quarantine``. Without a ``warehouse`` this is a dry run."""
    staging_store = Store(spark, staging)
    target = open_warehouse(staging_store, warehouse)
    with target.new_version() as draft:
        films = draft.read(MOVIE.name)
        run_in_parallel(
            spark,
            [
                partial(load.load, draft, staging_store.read(load.feed.table), films)
                for load in CHILD_LOADS
            ],
        )
    return _recover_orphans(target, target, max_days)
