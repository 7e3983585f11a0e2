"""Load the child tables of the film table: box-office figures and reviews.

All four loads parse a date and value columns, look up the film, deduplicate by key and insert the
keys not yet stored. They differ only in the configuration at the end of this module.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxreel.functions.dates import day_first, strict_dmy
from boxreel.functions.frames import derive, null_unless, project
from boxreel.functions.numbers import has_figure, integer, money, whole_count
from boxreel.functions.sql import literal, struct_of
from boxreel.functions.text import is_blank
from boxreel.operators.changes import get_next_id, deduplicate_by_key
from boxreel.operators.constraints import Table, enforce
from boxreel.operators.joins import join_lookup, prefilter_by_keys
from boxreel.operators.ordering import with_row_numbers
from boxreel.plans.warehouse.films import raise_on_invalid_rows
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import (
    CRITIC_FEED,
    DISTRIBUTION,
    EXPERT_REVIEWS,
    LAYOUTS,
    PERFORMANCE,
    SALES_FEED,
    USER_FEED,
    USER_REVIEWS,
    Feed,
)
from boxreel.sources.layout import Layout, materialize_with_months
from boxreel.sources.store import Transaction, Snapshot


def _is_not_blank(text: str) -> Column:
    return ~is_blank(text)


def _is_unparseable_date(text: str) -> Column:
    return _is_not_blank(text) & day_first(text).isNull()


@dataclass(frozen=True)
class FieldParser:
    """Parser for one staged string column. ``is_stated`` distinguishes unparseable values from missing ones."""

    source: str
    read: Callable[[str], Column] = F.col
    is_stated: Callable[[str], Column] = _is_not_blank


@dataclass(frozen=True)
class ChildLoad:
    """Loads one child table from one feed.

    A staged row is identified by its unparsed ``texts`` columns and by the ``date`` parsed into
    ``date_column``. ``film`` is the subset of these used as the join key to the film table, and ``key`` is
    the table's natural key. Deduplication keeps the row that sorts first by ``values`` for each key.
    """

    table: Table
    feed: Feed
    texts: tuple[str, ...]
    date_column: str
    date: FieldParser
    film: tuple[str, ...]
    key: tuple[str, ...]
    values: Mapping[str, FieldParser]
    id_column: str | None = None
    layout: Layout = Layout()

    @property
    def row_id(self) -> str:
        return self.id_column or "movie_id"

    @property
    def figures(self) -> list[str]:
        """The names of the numeric value columns."""
        return [name for name in self.values if self.table.columns[name] != "string"]

    @property
    def quarantine(self) -> str:
        return f"{self.table.name}_quarantine"

    @property
    def readings(self) -> dict[str, FieldParser]:
        return {self.date_column: self.date, **self.values}

    def _typed_columns(self, staged: DataFrame) -> list[Column | str]:
        parsed_columns = [
            parser.read(parser.source).alias(name)
            for name, parser in self.readings.items()
        ]
        return [
            *self.texts,
            *parsed_columns,
            F.expr(struct_of(staged.columns)).alias("staged"),
        ]

    def typed(self, staged: DataFrame) -> DataFrame:
        """Return each row's identifying columns and parsed values, plus the raw row as a ``staged`` struct."""
        return staged.select(self._typed_columns(staged))

    def resolve(self, staged: DataFrame, films: DataFrame) -> DataFrame:
        """Parse every staged row and join it to its film, setting ``reason`` on rejected rows.

        The raw row is kept as ``staged``, and ``unreadable`` lists the columns that failed to parse.
        """
        film_lookup = project(
            films, *dict.fromkeys(self.film + self.table.foreign_key), has_film="true"
        )
        # Parse after the join so that it carries only the raw strings, plus the date if that is part of the join key.
        date_key_columns = {
            name: self.date.read(self.date.source)
            for name in self.film
            if name == self.date_column
        }
        joined = join_lookup(
            staged.withColumns(date_key_columns), film_lookup, self.film
        )
        rows = joined.select(
            *self._typed_columns(staged),
            *(name for name in film_lookup.columns if name not in self.film),
        )
        is_key_missing = " OR ".join(
            f"staged.{column} IS NULL" for column in (*self.texts, self.date.source)
        )
        reason = f"""CASE WHEN {is_key_missing} THEN 'missing_key' WHEN {self.date_column} IS NULL THEN 'bad_date'
            WHEN has_film IS NULL THEN 'unknown_film' END"""
        unparseable_columns = [
            F.when(
                F.isnull(name) & parser.is_stated(f"staged.{parser.source}"),
                parser.source,
            )
            for name, parser in self.readings.items()
        ]
        return (
            derive(rows, reason=reason)
            .withColumn("unreadable", F.concat_ws(",", *unparseable_columns))
            .drop("has_film")
        )

    def set_aside(
        self, resolved: DataFrame, report_condition: str
    ) -> tuple[DataFrame, set[int]]:
        """Materialize keys and values of accepted rows and ``staged`` for reported ones. Also return the accepted months."""
        typed_columns = list(dict.fromkeys([*self.key, *self.readings]))
        rows = null_unless(
            resolved.select(*typed_columns, "staged", "reason", "unreadable"),
            "reason IS NULL",
            typed_columns,
        )
        return materialize_with_months(
            null_unless(rows, report_condition, ["staged"]),
            self.date_column,
            "reason IS NULL",
        )

    def load(
        self,
        draft: Transaction,
        staged: DataFrame,
        films: DataFrame,
        strict: bool = False,
        keep_reports: bool = False,
    ) -> DataFrame:
        """Insert the new rows into the table within the transaction, and return them.

        Also writes three report tables: ``_quarantine`` for rejected rows, ``_unreadable`` for
        rows where an unparseable value became null, and ``_skipped`` for existing or duplicate
        keys. Each load overwrites the reports, or appends to them if ``keep_reports`` is set.
        """
        rows, months = self.set_aside(
            self.resolve(staged, films), "reason IS NOT NULL OR unreadable != ''"
        )
        if strict:
            raise_on_invalid_rows(
                rows.where("unreadable != ''").select("unreadable", "staged.*"),
                self.table.name,
            )
        inserted, _ = run_in_parallel(
            draft.spark,
            [
                lambda: self.insert(
                    draft, rows.where("reason IS NULL"), months, films, keep_reports
                ),
                lambda: self._report_faults(draft, rows, append=keep_reports),
            ],
        )
        return inserted

    def insert(
        self,
        draft: Transaction,
        accepted: DataFrame,
        months: Collection[int],
        films: DataFrame,
        keep_reports: bool,
    ) -> DataFrame:
        """Insert and return one row for each key not yet stored. All ``accepted`` rows must fall within ``months``."""

        def deduplicate() -> DataFrame:
            existing_rows = prefilter_by_keys(
                self.stored_in(draft, months), accepted, self.key
            )
            return deduplicate_by_key(
                accepted, existing_rows, self.key, list(self.values)
            )

        deduplicated, first_id = run_in_parallel(
            draft.spark, [deduplicate, lambda: self.id_column and self._next_id(draft)]
        )
        deduplicated = (
            with_row_numbers(deduplicated, self.id_column, first_id)
            if self.id_column
            else materialize(deduplicated)
        )
        table_name = self.table.name
        new_rows = self.table.conform(deduplicated.where("NOT is_stored"))
        inserted, next_free_id, *_ = run_in_parallel(
            draft.spark,
            [
                lambda: self.layout.unless_set(draft, table_name).write(
                    draft, table_name, new_rows, append=True
                ),
                lambda: self.id_column and get_next_id(new_rows, self.id_column),
                lambda: draft.write(
                    f"{table_name}_skipped",
                    self._skipped(deduplicated),
                    append=keep_reports,
                ),
                # The new rows are already deduplicated against the stored rows, so those need no second shuffle.
                lambda: enforce(self.table, new_rows, parent=films),
            ],
        )
        if self.id_column:
            draft.facts(table_name)["next_id"] = max(first_id, next_free_id)
        return inserted

    def stored_in(self, snapshot: Snapshot, months: Collection[int]) -> DataFrame:
        """Read the stored rows that could share a key with rows in the given months."""
        if self.layout.day:
            return self.layout.read_months(
                snapshot, self.table.name, months, if_absent=self.table.ddl
            )
        return snapshot.read(self.table.name, if_absent=self.table.ddl)

    def _next_id(self, draft: Transaction) -> int:
        """Return the next free id. Each load saves it in table metadata, so only externally written tables are scanned."""
        saved_next_id = draft.facts(self.table.name).get("next_id")
        return saved_next_id or get_next_id(
            draft.read(self.table.name, if_absent=self.table.ddl), self.id_column
        )

    def _report_faults(self, draft: Transaction, rows: DataFrame, append: bool) -> None:
        quarantine_table = self.quarantine
        unreadable_table = f"{self.table.name}_unreadable"
        target_expr = f"IF(reason IS NULL, {literal(unreadable_table)}, {literal(quarantine_table)}) AS target"
        invalid_rows = rows.where("staged IS NOT NULL").selectExpr(
            "staged.*", "reason", "unreadable", target_expr
        )
        staged_columns = rows.schema["staged"].dataType.names
        columns_by_table = {
            quarantine_table: [*staged_columns, "reason"],
            unreadable_table: [*staged_columns, "unreadable"],
        }
        draft.write_routed(invalid_rows, "target", columns_by_table, append)

    def _skipped(self, deduplicated: DataFrame) -> DataFrame:
        return project(
            deduplicated.where("is_stored OR n_rows > 1"),
            *self.key,
            reason="IF(is_stored, 'already_stored', 'repeated')",
            n_rows="IF(is_stored, n_rows, n_rows - 1)",
        )


PERFORMANCE_LOAD = ChildLoad(
    PERFORMANCE,
    SALES_FEED,
    texts=("title",),
    date_column="reldate",
    # A valid date in another format is also rejected here, but it does not fail a strict load.
    date=FieldParser("date_normalized", strict_dmy, _is_unparseable_date),
    film=("title", "reldate"),
    key=("movie_id",),
    values={
        "production_budget": FieldParser("production_budget", money, has_figure),
        "worldwide_box_office": FieldParser("worldwide_box_office", money, has_figure),
        "opening_weekend_revenue": FieldParser("opening_weekend", money, has_figure),
    },
)
DISTRIBUTION_LOAD = ChildLoad(
    DISTRIBUTION,
    SALES_FEED,
    texts=("title",),
    date_column="reldate",
    date=FieldParser("date_normalized", day_first),
    film=("title", "reldate"),
    key=("movie_id",),
    values={
        "opening_weekend_revenue": FieldParser("opening_weekend", money, has_figure),
        "theatre_count": FieldParser("theatre_count", whole_count, has_figure),
        "avg_run_per_theatre": FieldParser("avg_run_per_theatre", money, has_figure),
    },
)
USER_REVIEW_LOAD = ChildLoad(
    USER_REVIEWS,
    USER_FEED,
    texts=("url", "reviewer"),
    date_column="datep",
    date=FieldParser("datep", day_first),
    film=("url",),
    key=("movie_id", "reviewer", "datep"),
    values={"idvscore": FieldParser("idvscore", integer)},
    id_column="review_id",
    layout=LAYOUTS[USER_REVIEWS.name],
)
EXPERT_REVIEW_LOAD = ChildLoad(
    EXPERT_REVIEWS,
    CRITIC_FEED,
    texts=("url", "reviewer_normalized"),
    date_column="review_date",
    date=FieldParser("date_normalized", day_first),
    film=("url",),
    key=("movie_id", "reviewer_normalized", "review_date"),
    values={
        "idvscore": FieldParser("idvscore", integer),
        "reviewer": FieldParser("reviewer"),
    },
    id_column="expert_review_id",
    layout=LAYOUTS[EXPERT_REVIEWS.name],
)
CHILD_LOADS = (
    PERFORMANCE_LOAD,
    DISTRIBUTION_LOAD,
    USER_REVIEW_LOAD,
    EXPERT_REVIEW_LOAD,
)
