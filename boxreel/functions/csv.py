"""Regex patterns and column expressions for the CSV dialects used by database exports."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxreel.functions.sql import ColumnOrName
from boxreel.functions.text import matches

# Placeholder for null values in exported files.
NULL_TOKEN = "NULL"


@dataclass(frozen=True)
class Dialect:
    """Comma-separated UTF-8 with double quotes. Within quotes, ``escape`` escapes a quote or itself.

    The patterns use only possessive quantifiers to avoid backtracking and stack overflows on long input.
    """

    header: bool
    escape: str = '"'

    @property
    def inside_quotes(self) -> str:
        """Pattern for quoted text up to and including its closing quote."""
        if self.escape == '"':
            return r'(?:[^"]++|"")*+"'
        escape = re.escape(self.escape)
        return rf'(?:[^"{escape}]++|{escape}["{escape}]?+)*+"'

    @property
    def balanced(self) -> str:
        """Pattern for text with balanced quotes."""
        return rf'(?:[^"]++|"{self.inside_quotes})*+'

    @property
    def record(self) -> str:
        """Pattern for a non-empty record without its line terminator. An unclosed quote consumes the remaining text."""
        return rf'(?s)(?:[^"\r\n]++|\r(?!\n)|"{self.inside_quotes}|".*+)++'


def find_records(text: ColumnOrName, dialect: Dialect) -> Column:
    return F.regexp_extract_all(text, F.lit(dialect.record), 0)


def _unquote_field(field: Column, dialect: Dialect) -> Column:
    """Unquote and unescape a field, which may mix quoted and unquoted segments."""
    escape = re.escape(dialect.escape)

    def unquote_segment(segment: Column) -> Column:
        unquoted = F.regexp_replace(
            segment, rf'\A"|{escape}(["{escape}])(?!\z)|"\z', "$1"
        )
        return F.when(segment.startswith('"'), unquoted).otherwise(segment)

    segments = F.regexp_extract_all(
        field, F.lit(rf'[^"]++|"{dialect.inside_quotes}'), 0
    )
    return F.array_join(F.transform(segments, unquote_segment), "")


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, or return null if a quote is unclosed. Only unquoted empty fields become null."""

    def parse_field(field: Column) -> Column:
        return F.when(field.contains('"'), _unquote_field(field, dialect)).when(
            field != "", field
        )

    field_pattern = rf'((?:[^",]++|"{dialect.inside_quotes})*+),'
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(field_pattern), 1
    )
    fields = F.when(~record.contains('"'), F.split(record, ",")).when(
        matches(record, dialect.balanced), regex_fields
    )
    return F.transform(fields, parse_field)


def to_csv_line(fields: ColumnOrName) -> Column:
    """Serialize a string array as a CSV line with no terminator, doubling quotes and writing nulls as ``NULL``."""

    def format_field(text: Column) -> Column:
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(matches(text, r'[^",\r\n]++'), text), quoted_text, F.lit(NULL_TOKEN)
        )

    return F.array_join(F.transform(fields, format_field), ",")
