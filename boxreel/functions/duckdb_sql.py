"""DuckDB SQL equivalents of the column expressions, used to cross-check job results."""


def _parse_date(text: str, formats: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}')"
        f" THEN try_strptime(regexp_extract({text}, '{pattern}', 1), '{date_format}')"
        for pattern, date_format in formats.items()
    )
    return f"CAST(CASE WHEN contains({text}, '0000') THEN NULL {cases} END AS DATE)"


_SLASH_FORMATS = {r"(\d\d?/\d\d?/\d{4})": "%d/%m/%Y"}
_MONTH_NAME_FORMATS = {r"([A-Z][a-z][a-z] \d\d? \d{4})": "%b %d %Y"}
_DASH_FORMATS = {
    r"(\d\d?-\d\d?-\d{4})": "%d-%m-%Y",
    r"(\d{4}-\d\d?-\d\d?)([ T]\d\d:\d\d:\d\d)?": "%Y-%m-%d",
}


def parse_strict_dmy(text: str) -> str:
    return _parse_date(text, {r"(\d\d/\d\d/\d{4})": "%d/%m/%Y"})


def parse_month_name_date(text: str) -> str:
    return _parse_date(text, _MONTH_NAME_FORMATS)


def parse_lenient_dmy(text: str) -> str:
    return _parse_date(f"trim({text}, ' ')", _SLASH_FORMATS)


def parse_day_first_date(text: str) -> str:
    return _parse_date(
        f"trim({text}, ' ')", _SLASH_FORMATS | _DASH_FORMATS | _MONTH_NAME_FORMATS
    )


def _parse_number(text: str, sql_type: str) -> str:
    cleaned = f"regexp_replace({text}, '[^0-9.-]', '', 'g')"
    return rf"CASE WHEN regexp_full_match({cleaned}, '-?(\d+\.?\d*|\.\d+)') THEN TRY_CAST({cleaned} AS {sql_type}) END"


def parse_money(text: str) -> str:
    return _parse_number(text, "DECIMAL(14,2)")


def parse_count(text: str) -> str:
    return f"TRY_CAST({_parse_number(text, 'DECIMAL(18,0)')} AS INTEGER)"


def parse_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN TRY_CAST({text} AS INTEGER) END"


def pearson(x: str, y: str) -> str:
    return f"nullif(corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)), 'nan'::DOUBLE)"


def average_rank(value: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2"


def _incomplete_beta(x: str, a: str, b: str) -> str:
    """Build SQL for the regularized incomplete beta function.

    Uses the hypergeometric series, so the check is independent of the continued fraction used by the jobs.
    """
    term = f"exp(lgamma({a} + {b} + k) - lgamma({b}) - lgamma({a} + k + 1) + ({a} + k) * ln({x}) + {b} * ln(1 - {x}))"
    return f"list_sum([{term} FOR k IN range(200 + CAST(50 / (1 - {x}) AS BIGINT))])"


def correlation_p_value(r: str, dof: str) -> str:
    r_squared = f"({r} * {r})"
    half_dof = f"(({dof}) / 2)"
    tail = _incomplete_beta(f"(1 - {r_squared})", half_dof, "0.5")
    return f"""CASE WHEN {r} IS NULL OR {dof} < 1 THEN NULL WHEN {r} = 0 THEN 1 WHEN abs({r}) > 1 - 1e-14 THEN 0
        WHEN {r_squared} < least(0.5, 4 / ({dof})) THEN 1 - {_incomplete_beta(r_squared, "0.5", half_dof)}
        WHEN {tail} < 1e-300 THEN 0 ELSE {tail} END"""
