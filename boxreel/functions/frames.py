"""DataFrame helpers for projections and aggregations built from named SQL expressions.

An expression may reference earlier aliases. An input column takes precedence over an alias with the same name.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.sql import literal, quoted


def _alias_expressions(formulas: Mapping[str, str]) -> list[str]:
    return [f"{formula} AS {quoted(name)}" for name, formula in formulas.items()]


def derive(rows: DataFrame, /, **formulas: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(formula) for name, formula in formulas.items()}
    )


def project(rows: DataFrame, /, *columns: str, **formulas: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions in ``formulas``."""
    return rows.selectExpr(*map(quoted, columns), *_alias_expressions(formulas))


def aggregate(rows: DataFrame, by: Sequence[str], /, **formulas: str) -> DataFrame:
    """Aggregate to one row per group of ``by``, or to a single row if ``by`` is empty."""
    return rows.groupBy(*map(quoted, by)).agg(
        *map(F.expr, _alias_expressions(formulas))
    )


def null_unless(rows: DataFrame, condition: str, columns: Iterable[str]) -> DataFrame:
    """Set ``columns`` to null in rows that do not satisfy ``condition``."""
    return derive(
        rows,
        **{column: f"IF({condition}, {quoted(column)}, NULL)" for column in columns},
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's key as a leading ``label_column``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label_column)}", "*")
        for name, df in dfs.items()
    )
