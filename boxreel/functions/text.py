"""Text cleaning and normalization for cells, headers, titles and names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boxreel.functions.sql import ColumnOrName

# Unicode whitespace, including non-breaking spaces, plus the four ASCII separator control characters.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x10000))))
# Null placeholders used in exports: the empty string, NULL and \N.
_NULL_TOKEN_PATTERN = r"(?i)\A *+(?:NULL|\\N)? *+\z"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def _replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def blank_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return matches(text, " *+")


def is_null_token(text: ColumnOrName) -> Column:
    """Check whether the string is a null placeholder, ignoring case and surrounding spaces."""
    return F.regexp_like(text, F.lit(_NULL_TOKEN_PATTERN))


def clean_cell(text: ColumnOrName) -> Column:
    """Replace line breaks with spaces and remove double quotes, leading pipes and padding. Returns null if empty."""
    single_line = strip(_replace_literal(_replace_literal(text, "\r", " "), "\n", " "))
    return blank_to_null(
        strip(F.ltrim(_replace_literal(single_line, '"', ""), F.lit("|")))
    )


def drop_dot_runs(text: ColumnOrName) -> Column:
    """Remove the ellipses that mark truncated titles, preserving single dots. Returns null if empty."""
    return blank_to_null(strip(F.regexp_replace(text, r"\.{2,}", "")))


@F.pandas_udf(StringType())
def _decompose_and_lower(text: pd.Series) -> pd.Series:
    """Normalize to NFD and lowercase. Uses a UDF because Spark has no built-in Unicode decomposition."""
    return text.str.normalize("NFD").str.lower()


def lower_without_accents(text: ColumnOrName) -> Column:
    return F.regexp_replace(_decompose_and_lower(text), r"\p{Mn}", "")


def header_to_name(header: ColumnOrName) -> Column:
    """Convert a header to snake_case: ``Avg. Run per Théâtre`` becomes ``avg_run_per_theatre``."""
    normalized = F.regexp_replace(lower_without_accents(header), "['’]", "")
    return F.regexp_replace(normalized, r"[ /:,?().\-_]+", "_")


def fold_title(title: ColumnOrName) -> Column:
    """Normalize a title to lowercase, unaccented letters and digits."""
    return F.regexp_replace(_decompose_and_lower(title), r"[^\p{L}\p{N}]+", "")


def critic_name(byline: ColumnOrName) -> Column:
    """Normalize a critic's byline by lowercasing it and removing accents, extra whitespace and a leading ``By``."""
    normalized = F.regexp_replace(
        strip(lower_without_accents(byline)), f"[{_WHITESPACE_CHARS}]+", " "
    )
    return blank_to_null(F.regexp_replace(normalized, r"\Aby ", ""))
