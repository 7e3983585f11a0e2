"""Validate a staged delivery against the warehouse key constraints before loading it."""

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.dates import day_first
from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.functions.sql import array_of, literal, stack_rows
from boxreel.operators.changes import deduplicate_by_key
from boxreel.operators.constraints import (
    evaluate_candidate_keys,
    find_orphans,
    find_duplicate_keys,
)
from boxreel.plans.warehouse.children import (
    EXPERT_REVIEW_LOAD,
    USER_REVIEW_LOAD,
    ChildLoad,
)
from boxreel.schemas import (
    CRITIC_FEED,
    FEEDS,
    LISTING_FEED,
    MOVIE,
    SALES_FEED,
    USER_FEED,
    Feed,
)
from boxreel.sources.store import Store

# Columns that must be populated for a staged row to load. The date column must come last.
REQUIRED_COLUMNS = {
    LISTING_FEED: ("url", "title", "reldate"),
    SALES_FEED: ("title", "date_normalized"),
    USER_FEED: ("url", "reviewer", "datep"),
    CRITIC_FEED: ("url", "reviewer_normalized", "date_normalized"),
}
# Warehouse unique keys expressed as staging columns; ``day`` is the parsed date.
UNIQUE_KEYS = {
    "movie_url": (LISTING_FEED, ("url",)),
    "movie_title_date": (LISTING_FEED, ("title", "day")),
    "sales_title_date": (SALES_FEED, ("title", "day")),
    "user_review": (USER_FEED, ("url", "reviewer", "day")),
    "expert_review": (CRITIC_FEED, ("url", "reviewer_normalized", "day")),
}
# Join keys from each feed to the movie table.
FILM_KEYS = {SALES_FEED: ("title", "day"), USER_FEED: ("url",), CRITIC_FEED: ("url",)}


def _read_staged_with_dates(store: Store, *feeds: Feed) -> dict[Feed, DataFrame]:
    """Read each feed's staging table and parse its date column into ``day``."""
    tables = store.read_by_name(feed.table for feed in feeds)
    return {
        feed: tables[feed.table].withColumn(
            "day", day_first(REQUIRED_COLUMNS[feed][-1])
        )
        for feed in feeds
    }


def _find_not_null_violations(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return one row per invalid required value, with its ``column_name`` and the violated ``rule``."""

    def violation_expr(column: str) -> str:
        date_check = (
            "WHEN day IS NULL THEN 'unreadable'" if column == columns[-1] else ""
        )
        return f"CASE WHEN {column} IS NULL THEN 'null' WHEN trim({column}) = '' THEN 'blank' {date_check} END"

    stack_expr = stack_rows(
        [(literal(column), violation_expr(column)) for column in columns],
        "column_name, rule",
    )
    return rows.selectExpr("*", stack_expr).where("rule IS NOT NULL").drop("day")


def check_not_null(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Count the null, blank and unparseable values in each required column.

    Failing rows are written to ``<table>_offenders``.
    """
    staged = _read_staged_with_dates(Store(spark, staging), *FEEDS)
    violations = {
        f"{feed.table}_offenders": _find_not_null_violations(df, REQUIRED_COLUMNS[feed])
        for feed, df in staged.items()
    }
    report = Store(spark, output).publish(violations)

    def read_violations_with_totals(feed: Feed) -> DataFrame:
        total_df = aggregate(staged[feed], [], size="count(*)")
        column_totals = derive(
            total_df,
            column_name=f"explode({array_of(map(literal, REQUIRED_COLUMNS[feed]))})",
        )
        feed_violations = report.read(f"{feed.table}_offenders").select(
            "column_name", "rule"
        )
        return feed_violations.unionByName(column_totals, allowMissingColumns=True)

    counts = aggregate(
        union_labelled(
            "table_name",
            {feed.table: read_violations_with_totals(feed) for feed in FEEDS},
        ),
        ["table_name", "column_name"],
        row_count="max(size)",
        null_rows="count_if(rule = 'null')",
        blank_rows="count_if(rule = 'blank')",
        unreadable_rows="count_if(rule = 'unreadable')",
    )
    return derive(counts, passed="null_rows + blank_rows + unreadable_rows = 0")


def check_unique_keys(spark: SparkSession, staging: str) -> DataFrame:
    """List duplicate key values. ``n_versions = 1`` means the rows are exact duplicates."""
    staged = _read_staged_with_dates(Store(spark, staging), *FEEDS)

    def find_feed_duplicates(feed: Feed, key: tuple[str, ...]) -> DataFrame:
        key_values = array_of(f"string({column})" for column in key)
        duplicates = find_duplicate_keys(staged[feed].select(*feed.columns, "day"), key)
        return duplicates.selectExpr(
            f"{key_values} AS key_values", "n_rows", "n_versions"
        )

    return union_labelled(
        "key_name",
        {
            name: find_feed_duplicates(feed, key)
            for name, (feed, key) in UNIQUE_KEYS.items()
        },
    )


def check_candidate_keys(spark: SparkSession, staging: str) -> DataFrame:
    """Evaluate progressively wider column sets as primary key candidates for user reviews."""
    reviews = (
        Store(spark, staging)
        .read(USER_FEED.table)
        .withColumn("datep", day_first("datep"))
    )
    key_columns = ("url", "reviewer", "datep", "idvscore")
    return evaluate_candidate_keys(
        reviews, [key_columns[:width] for width in range(1, len(key_columns) + 1)]
    )


def check_foreign_keys(
    spark: SparkSession,
    staging: str,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """List films that are referenced by staged rows but missing from the warehouse.

    Orphan rows are written to ``<table>_orphans``. ``warehouse`` defaults to ``staging``.
    """
    staged = _read_staged_with_dates(Store(spark, staging), *FILM_KEYS)
    films = (
        Store(spark, warehouse or staging)
        .read(MOVIE.name)
        .withColumnRenamed("reldate", "day")
    )
    orphans = {
        f"{feed.table}_orphans": find_orphans(staged[feed], films, key)
        for feed, key in FILM_KEYS.items()
    }
    report = Store(spark, output).publish(orphans)

    def read_orphan_keys(feed: Feed) -> DataFrame:
        ref_column, *date_key = FILM_KEYS[feed]
        return project(
            report.read(f"{feed.table}_orphans"),
            film_ref=ref_column,
            reldate="day" if date_key else "date(NULL)",
        )

    orphan_keys = union_labelled(
        "table_name", {feed.table: read_orphan_keys(feed) for feed in FILM_KEYS}
    )
    return aggregate(orphan_keys, orphan_keys.columns, orphan_rows="count(*)")


def _count_load_outcomes(
    load: ChildLoad, staged: DataFrame, films: DataFrame, stored: DataFrame
) -> DataFrame:
    valid_key_exprs = {
        column: f"IF(reason IS NULL, {column}, NULL)" for column in load.key
    }
    resolved = project(load.resolve(staged, films), "reason", **valid_key_exprs)
    totals = aggregate(
        deduplicate_by_key(resolved, derive(stored, reason="NULL"), resolved.columns),
        [],
        missing_key="sum(n_rows) FILTER (WHERE reason = 'missing_key')",
        bad_date="sum(n_rows) FILTER (WHERE reason = 'bad_date')",
        unknown_film="sum(n_rows) FILTER (WHERE reason = 'unknown_film')",
        already_stored="sum(n_rows) FILTER (WHERE is_stored)",
        inserted="count(*) FILTER (WHERE reason IS NULL AND NOT is_stored)",
        repeated="sum(n_rows - 1) FILTER (WHERE reason IS NULL AND NOT is_stored)",
    )
    return totals.unpivot([], totals.columns, "outcome", "n").fillna(0)


def count_review_load_outcomes(
    spark: SparkSession, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Dry-run the review loads and count staged rows by outcome. ``warehouse`` defaults to ``staging``."""
    loads = {"user": USER_REVIEW_LOAD, "critic": EXPERT_REVIEW_LOAD}
    staged = Store(spark, staging).read_by_name(
        load.feed.table for load in loads.values()
    )
    stored = Store(spark, warehouse or staging).read_by_name(
        [MOVIE.name, *(load.table.name for load in loads.values())]
    )
    outcomes = {
        feed: _count_load_outcomes(
            load, staged[load.feed.table], stored[MOVIE.name], stored[load.table.name]
        )
        for feed, load in loads.items()
    }
    return union_labelled("feed", outcomes)
