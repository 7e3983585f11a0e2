"""Parsers for monetary amounts, counts and scores. Invalid or out-of-range input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxreel.functions.sql import ColumnOrName
from boxreel.functions.text import matches

# Characters retained when cleaning a number. Currency symbols, separators and words are stripped.
_NUMERIC_CHARS = r"0-9.\-"
_UNSIGNED_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"


def _clean_numeric_text(text: ColumnOrName) -> Column:
    cleaned = F.regexp_replace(text, f"[^{_NUMERIC_CHARS}]+", "")
    return F.when(matches(cleaned, f"-?{_UNSIGNED_PATTERN}"), cleaned)


def has_figure(text: ColumnOrName) -> Column:
    """Check for a digit, decimal point or minus sign, to distinguish malformed numbers from missing ones."""
    return F.regexp_like(text, F.lit(f"[{_NUMERIC_CHARS}]"))


def money(text: ColumnOrName) -> Column:
    """Parse an amount as ``decimal(14,2)``, rounding half away from zero: ``$1,234.505`` becomes 1234.51."""
    return _clean_numeric_text(text).try_cast("decimal(14,2)")


def whole_count(text: ColumnOrName) -> Column:
    """Parse and round a count: ``2,433.5`` becomes 2434. Casting directly to int would truncate instead."""
    return _clean_numeric_text(text).try_cast("decimal(10,0)").try_cast("int")


def integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer with an optional sign. Accepts ``+7`` but not ``7.0``."""
    trimmed = F.trim(text)
    return F.when(matches(trimmed, r"[+-]?\d++"), trimmed).try_cast("int")


def number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    trimmed = F.trim(text)
    value = F.when(
        matches(trimmed, rf"[+-]?{_UNSIGNED_PATTERN}(?:[eE][+-]?\d++)?"), trimmed
    ).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def to_decimal(value: Column, precision: int, scale: int = 2) -> Column:
    """Cast a float to decimal, rounding half away from zero. Returns null if it is not finite or overflows."""
    return value.cast("double").try_cast(f"decimal({precision},{scale})")
