"""DuckDB reference queries for independently validating the ingest jobs."""

from boxreel.functions.duckdb_sql import parse_day_first_date
from boxreel.schemas import LISTING_FEED, WAREHOUSE_TABLES


def _strip_whitespace_sql(expr: str) -> str:
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def clean_text_sql(column: str) -> str:
    single_line_expr = _strip_whitespace_sql(
        f"replace(replace({column}, chr(13), ' '), chr(10), ' ')"
    )
    cleaned_expr = _strip_whitespace_sql(
        f"ltrim(replace({single_line_expr}, chr(34), ''), '|')"
    )
    return (
        _strip_whitespace_sql(f"regexp_replace({cleaned_expr}, '[.][.]+', '', 'g')")
        if column == "title"
        else cleaned_expr
    )


CLEANED_LISTINGS = f"""
    SELECT {", ".join(f"nullif({clean_text_sql(column)}, '') AS {column}" for column in LISTING_FEED.columns)}
    FROM metaclean_raw WHERE coalesce({", ".join(LISTING_FEED.columns)}) IS NOT NULL
"""

LISTINGS_AFTER_CSV = f"""
    SELECT {", ".join(f"nullif({column}, 'NULL') AS {column}" for column in LISTING_FEED.columns)} FROM metaclean_raw
"""

SALES_POSITIONS = f"""
    SELECT rank() OVER (ORDER BY title NULLS LAST, reldate NULLS LAST) AS position, title, reldate, worldwide_box_office
    FROM (SELECT *, {parse_day_first_date("date_normalized")} AS reldate FROM sales_raw)
"""

USER_SCORES_PER_RUN = """
    SELECT run, movie_id, avg(idvscore) AS userscore_mean, count(*) AS users_n
    FROM user_reviews JOIN movie USING (movie_id)
    JOIN (VALUES ('default', 3, 28, ''), ('quoted', 0, 7, '''s')) runs(run, low, high, part)
        ON contains(title, part) AND datep - reldate > low AND datep - reldate <= high
    WHERE idvscore IS NOT NULL GROUP BY ALL
"""

REVIEW_TEXTS = "SELECT url, idvscore, reviewer, datep, rev FROM expert_reviews_full"

CATALOG_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, column_name, CAST(row_number() OVER () AS INTEGER) AS position,
            replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
            (SELECT count(*) FROM {table.name}) AS row_count
        FROM (DESCRIBE {table.name})"""
    for table in WAREHOUSE_TABLES
)
