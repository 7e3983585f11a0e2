"""The legacy warehouse schema, which uses natural keys (url, or title and date) instead of surrogate keys."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.dates import tolerant_dmy
from boxreel.functions.frames import derive, union_all
from boxreel.functions.sql import all_not_null
from boxreel.operators.constraints import Table, enforce
from boxreel.operators.joins import join_skewed
from boxreel.operators.ordering import with_row_numbers
from boxreel.plans.warehouse.children import (
    CHILD_LOADS,
    DISTRIBUTION_LOAD,
    EXPERT_REVIEW_LOAD,
    PERFORMANCE_LOAD,
    USER_REVIEW_LOAD,
    ChildLoad,
    FieldParser,
)
from boxreel.plans.warehouse.films import (
    flag_key_conflicts,
    read_listings,
    get_rejected_listings,
)
from boxreel.plans.warehouse.load import compute_control_totals
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import LISTING_FEED, MOVIE, STAGING_NAMES, WAREHOUSE_NAMES
from boxreel.sources.store import Transaction, Store

FILMS = Table(
    "movie",
    {"url": "string", "title": "string", "reldate": "date"},
    primary_key=("url",),
    unique=(("title", "reldate"),),
)


def _to_natural_key_load(load: ChildLoad, leave_out: str | None = None) -> ChildLoad:
    """Return a copy of ``load`` whose target table uses the film's natural key instead of ``movie_id``."""
    key = load.film + tuple(column for column in load.key if column != "movie_id")
    value_parsers = {
        name: parser for name, parser in load.values.items() if name != leave_out
    }
    column_types = {**FILMS.columns, **load.table.columns}
    table = Table(
        load.table.name,
        {name: column_types[name] for name in (*key, *value_parsers)},
        key,
        foreign_key=load.film,
    )
    layout = replace(load.layout, order=key if load.layout.day else ())
    return replace(
        load, table=table, key=key, values=value_parsers, id_column=None, layout=layout
    )


NATURAL_KEY_LOADS = (
    _to_natural_key_load(PERFORMANCE_LOAD),
    _to_natural_key_load(DISTRIBUTION_LOAD, leave_out="avg_run_per_theatre"),
    _to_natural_key_load(
        replace(USER_REVIEW_LOAD, date=FieldParser("datep", tolerant_dmy))
    ),
    _to_natural_key_load(EXPERT_REVIEW_LOAD),
)


def load_natural_key_warehouse(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the five natural-key tables from one delivery and return their control totals.

    Only a film's url is required in this schema; its title and date are nullable.
    """
    staged_tables = Store(spark, staging).read_by_name(STAGING_NAMES)
    warehouse = Store(spark, output)
    listings = derive(
        read_listings(staged_tables[LISTING_FEED.table]),
        reason="IF(url IS NULL, 'missing_key', NULL)",
    )
    flagged_df = flag_key_conflicts(listings.where("reason IS NULL"))
    films = FILMS.conform(flagged_df.where("conflict IS NULL"))
    with warehouse.new_version() as draft:
        for child in NATURAL_KEY_LOADS:
            draft.create_empty(child.table.name, child.table.ddl)
        run_in_parallel(
            spark,
            [
                lambda: draft.write_all(
                    {
                        FILMS.name: films,
                        "movie_quarantine": get_rejected_listings(listings, flagged_df),
                    }
                ),
                lambda: enforce(FILMS, films),
                *(
                    partial(child.load, draft, staged_tables[child.feed.table], films)
                    for child in NATURAL_KEY_LOADS
                ),
            ],
        )
    film_keys = {FILMS.name: FILMS.primary_key} | {
        child.table.name: child.film for child in NATURAL_KEY_LOADS
    }
    return union_all(
        compute_control_totals(warehouse.read(name), name, key)
        for name, key in film_keys.items()
    )


def _migrate_child(
    draft: Transaction, child: ChildLoad, rows: DataFrame, films: DataFrame
) -> None:
    joined_df = join_skewed(
        rows, films.select(*child.film, "movie_id"), child.film, "left"
    )
    joined_df = (
        with_row_numbers(joined_df, child.id_column)
        if child.id_column
        else materialize(joined_df)
    )
    migrated_df = joined_df.where("movie_id IS NOT NULL").select(
        [name for name in child.table.columns if name in joined_df.columns]
    )
    unmatched_df = joined_df.where("movie_id IS NULL").select(rows.columns)
    enforce(child.table, migrated_df)
    draft.write_all(
        {child.table.name: migrated_df, f"{child.table.name}_quarantine": unmatched_df}
    )


def migrate_natural_key_warehouse(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Migrate a warehouse to surrogate keys so all loads and analyses can run on it. Return its control totals.

    Films without a title or date cannot be migrated and are quarantined with their reviews.
    """
    source_tables = Store(spark, warehouse).read_by_name(WAREHOUSE_NAMES)
    target = Store(spark, output)
    is_complete = all_not_null(MOVIE.not_null)
    films = MOVIE.conform(
        with_row_numbers(
            source_tables[FILMS.name].where(is_complete), "movie_id", order=["url"]
        )
    )
    incomplete_films = source_tables[FILMS.name].where(f"NOT ({is_complete})")
    with target.new_version() as draft:
        run_in_parallel(
            spark,
            [
                lambda: draft.write_all(
                    {MOVIE.name: films, "movie_quarantine": incomplete_films}
                ),
                lambda: enforce(MOVIE, films),
                *(
                    partial(
                        _migrate_child,
                        draft,
                        child,
                        source_tables[child.table.name],
                        films,
                    )
                    for child in CHILD_LOADS
                ),
            ],
        )
    return union_all(
        compute_control_totals(target.read(name), name) for name in WAREHOUSE_NAMES
    )
