"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or finite number as a SQL string or double literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D"


def array_of(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def struct_of(columns: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def stack_rows(rows: Sequence[Sequence[str]], aliases: str) -> str:
    """Build a ``stack`` call that expands each input row into ``rows``, with the comma-separated column ``aliases``."""
    return f"stack({len(rows)}, {', '.join(value for row in rows for value in row)}) AS ({aliases})"


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)


def is_finite(value: str) -> str:
    """Build a predicate that is true for finite numbers. NaN fails because Spark orders it above infinity."""
    return f"abs(double({value})) < double('inf')"


def all_finite(columns: Iterable[str]) -> str:
    return " AND ".join(is_finite(quoted(column)) for column in columns)


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"
