"""Table definitions, and the not-null, unique and foreign-key checks run before publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.functions.sql import (
    all_not_null,
    array_of,
    literal,
    quoted,
    stack_rows,
    struct_of,
)
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.runtime import is_broadcastable, create_small_table

_MAX_EXAMPLES = 5
# Violation predicate per constraint type, based on the counts of new and existing rows that share the same values.
_VIOLATION_CONDITIONS = {
    "not null": "_new > 0",
    "unique": "_new > 0 AND _new + _others > 1",
    "foreign key": "_others = 0",
}


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint. Nothing is published."""


@dataclass(frozen=True)
class Table:
    """A table definition: column names, SQL types and constraints."""

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return project(
            df,
            **{
                name: f"CAST({quoted(name)} AS {dtype})"
                for name, dtype in self.columns.items()
            },
        )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (``n_rows``) and distinct row count (``n_versions``).

    Keys that contain a null are exempt, as in SQL.
    """
    distinct_rows = aggregate(
        df.where(all_not_null(key)), df.columns, _copies="count(*)"
    )
    return aggregate(
        distinct_rows, key, n_rows="sum(_copies)", n_versions="count(*)"
    ).where("n_rows > 1")


def evaluate_candidate_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]], task_keys: int = 400_000
) -> DataFrame:
    """Return null and duplicate counts for each candidate key, and whether it is a valid primary key.

    The input is counted and then scanned once. It is repartitioned so that each task holds at most
    about ``task_keys`` key values, which keeps per-task memory independent of table size.
    """
    columns = list(dict.fromkeys(column for key in candidates for column in key))
    keys = {",".join(key): key for key in candidates}

    def build_key_exprs(key: Sequence[str]) -> list[str]:
        """Null out non-key columns, or all columns if the key contains a null, so that those rows form one group."""
        return [
            f"IF({all_not_null(key) if c in key else 'false'}, {quoted(c)}, NULL)"
            for c in columns
        ]

    candidate_exprs = [
        (literal(name), all_not_null(key), *build_key_exprs(key))
        for name, key in keys.items()
    ]
    num_tasks = max(
        df.count() * len(keys) // task_keys + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Salting with the partition id spreads duplicate rows, and pre-aggregating per task reduces skew from hot keys.
    task_expr = f"int(pmod(xxhash64(spark_partition_id(), {', '.join(map(quoted, columns))}), {num_tasks}))"
    salted = project(df, *columns, _task=task_expr)
    group_cols = ["candidate", "complete", *columns]
    stack = stack_rows(candidate_exprs, ", ".join(map(quoted, group_cols)))
    partial_counts = aggregate(
        salted.repartitionById(num_tasks, "_task").selectExpr("_task", stack),
        ["_task", *group_cols],
        n="count(*)",
    )
    groups = aggregate(
        partial_counts.drop("_task").repartition(num_tasks, *map(quoted, group_cols)),
        group_cols,
        n="sum(n)",
    ).drop(*columns)
    all_candidates = create_small_table(
        df.sparkSession, [(name, False, 0) for name in keys], groups.schema
    )
    counts = aggregate(
        groups.union(all_candidates),
        ["candidate"],
        null_rows="sum(IF(complete, 0, n))",
        distinct_keys="count_if(complete)",
        repeated_keys="count_if(complete AND n > 1)",
        surplus_rows="sum(IF(complete, n - 1, 0))",
        largest_group="max(IF(complete, n, 0))",
    )
    return derive(counts, is_key="null_rows = 0 AND surplus_rows = 0")


def find_orphans(df: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key contains no nulls and has no match in ``parent``."""
    return join_skewed(df.where(all_not_null(key)), parent.select(*key), key, "anti")


class _Constraint(NamedTuple):
    kind: str
    columns: tuple[str, ...]


def _get_constraints(table: Table, with_foreign_key: bool) -> list[_Constraint]:
    rules = [
        _Constraint(
            "not null", tuple(dict.fromkeys(table.primary_key + table.not_null))
        )
    ]
    rules += [_Constraint("unique", key) for key in (table.primary_key, *table.unique)]
    return (
        [*rules, _Constraint("foreign key", table.foreign_key)]
        if with_foreign_key
        else rules
    )


def find_violations(
    table: Table,
    df: DataFrame,
    others: DataFrame | None = None,
    parent: DataFrame | None = None,
) -> DataFrame:
    """Return the constraints that ``df`` would violate as (rule, offender), with the offending values in JSON.

    ``others`` holds the existing rows that remain in the table; violations among those alone are ignored.
    All constraints are checked in a single aggregation over (rule, values).
    """
    rules = _get_constraints(table, with_foreign_key=parent is not None)
    columns = list(dict.fromkeys(column for rule in rules for column in rule.columns))

    def build_rule_exprs(rule: _Constraint) -> list[str]:
        """Build the rule's index and value expressions. Not-null applies to rows with a null, key rules to the rest."""
        is_applicable = f"({all_not_null(rule.columns)}) = {rule.kind != 'not null'}"
        value_exprs = [
            f"CAST({quoted(c) if c in rule.columns else 'NULL'} AS {table.columns[c]})"
            for c in columns
        ]
        return [f"IF({is_applicable}, {rules.index(rule)}, NULL)", *value_exprs]

    def stack_by_rule(
        source: DataFrame, source_rules: Sequence[_Constraint], is_new: bool = False
    ) -> DataFrame:
        names = ", ".join(["_rule", *map(quoted, columns)])
        return source.selectExpr(
            f"{is_new} AS _is_new",
            stack_rows([build_rule_exprs(rule) for rule in source_rules], names),
        )

    sources = [stack_by_rule(df, rules, is_new=True)]
    for rule in rules:
        if (
            reference_df := {"unique": others, "foreign key": parent}.get(rule.kind)
        ) is not None:
            sources.append(
                stack_by_rule(
                    prefilter_by_keys(
                        reference_df.select(*rule.columns), df, rule.columns
                    ),
                    [rule],
                )
            )
    groups = aggregate(
        union_all(sources).where("_rule IS NOT NULL"),
        ["_rule", *columns],
        _new="count_if(_is_new)",
        _others="count_if(NOT _is_new)",
    )
    rule_names = array_of(
        literal(f"{table.name} {rule.kind} ({', '.join(rule.columns)})")
        for rule in rules
    )
    violations = groups.where(
        f"{array_of(_VIOLATION_CONDITIONS[rule.kind] for rule in rules)}[_rule]"
    )
    return project(
        violations,
        rule=f"{rule_names}[_rule]",
        offender=f"to_json({struct_of(columns)})",
    )


def _may_have_duplicates(table: Table, df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any two non-null keys share a hash. If none do, uniqueness is proven without shuffling keys."""
    cast_exprs = ", ".join(
        f"CAST({quoted(column)} AS {table.columns[column]})" for column in key
    )
    hashes = project(df.where(all_not_null(key)), hash=f"xxhash64({cast_exprs})")
    return not aggregate(hashes, ["hash"], n="count(*)").where("n > 1").isEmpty()


def enforce(
    table: Table,
    df: DataFrame,
    others: DataFrame | None = None,
    parent: DataFrame | None = None,
) -> None:
    """Raise ``ConstraintViolation``, with a few examples, if ``find_violations`` returns any rows."""
    if others is None and not is_broadcastable(df):
        table = replace(
            table,
            unique=tuple(
                key for key in table.unique if _may_have_duplicates(table, df, key)
            ),
        )
    examples = (
        find_violations(table, df, others, parent)
        .orderBy("rule", "offender")
        .take(_MAX_EXAMPLES)
    )
    if examples:
        raise ConstraintViolation(
            "; ".join(f"{rule}: {offender}" for rule, offender in examples)
        )
