"""Date parsers. Each returns null unless the entire string matches its format and is a valid date.

Input is rewritten as year-month-day and then cast, so results do not depend on the session's
locale, time zone or time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxreel.functions.sql import ColumnOrName
from boxreel.functions.text import matches

# English month abbreviations in calendar order.
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_YEAR = r"((?!0000)\d{4})"
_PADDED_DMY_PATTERN = rf"\d\d/\d\d/{_YEAR}"
_SLASH_DMY_PATTERN = rf"\d\d?/\d\d?/{_YEAR}"
_DMY_PATTERN = rf"\d\d?([/-])\d\d?\1{_YEAR}"
_MONTH_NAME_PATTERN = rf"[A-Z][a-z]{{2}} \d\d? {_YEAR}"
_YMD_PATTERN = rf"({_YEAR}-\d\d?-\d\d?)(?:[ T]\d\d:\d\d:\d\d)?"


def _dmy_to_ymd(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"(\d+)\D(\d+)\D(\d+)", "$3-$2-$1")


def _month_number(text: ColumnOrName) -> Column:
    return F.find_in_set(F.substring(text, 1, 3), F.lit(_MONTHS))


def _month_name_to_ymd(text: ColumnOrName) -> Column:
    return F.concat_ws(
        "-",
        F.substring(text, -4, 4),
        _month_number(text),
        F.trim(F.substring(text, 5, 2)),
    )


def strict_dmy(text: ColumnOrName) -> Column:
    """Parse a date in exactly the format ``dd/MM/yyyy``, without trimming."""
    return F.when(matches(text, _PADDED_DMY_PATTERN), _dmy_to_ymd(text)).try_cast(
        "date"
    )


def month_name(text: ColumnOrName) -> Column:
    """Parse a date formatted exactly like ``Mar 5 2019``, without trimming."""
    return F.when(
        matches(text, _MONTH_NAME_PATTERN), _month_name_to_ymd(text)
    ).try_cast("date")


def tolerant_dmy(text: ColumnOrName) -> Column:
    """Parse a ``d/M/yyyy`` date after trimming spaces."""
    trimmed = F.trim(text)
    return F.when(matches(trimmed, _SLASH_DMY_PATTERN), _dmy_to_ymd(trimmed)).try_cast(
        "date"
    )


def day_first(text: ColumnOrName) -> Column:
    """Parse a date in any source format after trimming spaces. ``01/02/2020`` is parsed as February 1.

    Supported formats are ``d/M/yyyy``, ``d-M-yyyy``, ``Mar 5 2019`` and ``yyyy-M-d`` with an optional time.
    """
    trimmed = F.trim(text)
    return (
        F.when(matches(trimmed, _DMY_PATTERN), _dmy_to_ymd(trimmed))
        .when(
            matches(trimmed, _YMD_PATTERN), F.regexp_extract(trimmed, _YMD_PATTERN, 1)
        )
        .when(matches(trimmed, _MONTH_NAME_PATTERN), _month_name_to_ymd(trimmed))
        .try_cast("date")
    )


def parse_month_day(month_day: ColumnOrName, year: ColumnOrName) -> Column:
    """Parse a month and day, such as ``May 2`` or ``December 1st``, as a date in the given year."""
    text = F.concat(F.trim(month_day), F.lit(" "), F.trim(year))
    return month_name(
        F.regexp_replace(
            text, r"\A([A-Z][a-z]{2})[a-z]*\.? (\d\d?)(?:st|nd|rd|th)? ", "$1 $2 "
        )
    )
