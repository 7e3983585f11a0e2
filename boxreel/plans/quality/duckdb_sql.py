"""DuckDB reference queries used to independently verify the results of the data quality jobs."""

from boxreel.functions.duckdb_sql import (
    parse_day_first_date,
    parse_integer,
    parse_money,
    parse_month_name_date,
    parse_strict_dmy,
    parse_lenient_dmy,
    parse_count,
)
from boxreel.schemas import FEEDS

PARSED_DATES = f"""
    SELECT raw_text, count(*) AS n, {parse_strict_dmy("raw_text")} AS strict_dmy, {parse_month_name_date("raw_text")} AS month_name,
        {parse_lenient_dmy("raw_text")} AS tolerant, {parse_day_first_date("raw_text")} AS day_first
    FROM (
        SELECT reldate AS raw_text FROM metaclean_raw UNION ALL SELECT date_normalized FROM sales_raw
        UNION ALL SELECT datep FROM userreviews_raw UNION ALL SELECT datep FROM expert_reviews_full
    ) WHERE raw_text IS NOT NULL GROUP BY raw_text
"""

PARSED_SALES_FIGURES = f"""
    SELECT column_name, raw_text, count(*) AS n,
        IF(column_name = 'theatre_count', {parse_count("raw_text")}, {parse_money("raw_text")})::DECIMAL(14,2) AS amount,
        CASE WHEN amount IS NOT NULL THEN 'ok'
            WHEN regexp_matches(raw_text, '[0-9.-]') THEN 'bad' ELSE 'missing' END AS status
    FROM sales_raw UNPIVOT (raw_text FOR column_name IN (international_box_office, domestic_box_office,
        worldwide_box_office, production_budget, opening_weekend, theatre_count, avg_run_per_theatre))
    GROUP BY column_name, raw_text
"""

PARSED_SCORES = rf"""
    SELECT source, raw_text, count(*) AS n, {parse_integer("raw_text")} AS as_integer,
        CASE WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(raw_text AS DOUBLE)) THEN TRY_CAST(raw_text AS DOUBLE) END AS as_number
    FROM (
        SELECT 'user' AS source, idvscore AS raw_text FROM userreviews_raw
        UNION ALL SELECT 'critic', idvscore FROM expertreviews_raw
        UNION ALL SELECT 'metascore', metascore FROM metaclean_raw
        UNION ALL SELECT 'userscore', userscore FROM metaclean_raw
    ) WHERE raw_text IS NOT NULL GROUP BY source, raw_text
"""

REQUIRED_CELL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_rows, count(*) FILTER (trim({column}, ' ') = '') AS blank_rows,
            count(*) FILTER ({"date" in column} AND trim({column}, ' ') != '' AND {parse_day_first_date(column)} IS NULL)
                AS unreadable_rows,
            null_rows + blank_rows + unreadable_rows = 0 AS passed
        FROM {table}"""
    for table, columns in {
        "metaclean_raw": "url title reldate",
        "sales_raw": "title date_normalized",
        "userreviews_raw": "url reviewer datep",
        "expertreviews_raw": "url reviewer_normalized date_normalized",
    }.items()
    for column in columns.split()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS key_name, [{key}] AS key_values, count(*) AS n_rows, count(DISTINCT staged) AS n_versions
        FROM {table} staged GROUP BY key_values HAVING n_rows > 1 AND list_count(key_values) = len(key_values)"""
    for name, table, key in [
        ("movie_url", "metaclean_raw", "url"),
        (
            "movie_title_date",
            "metaclean_raw",
            f"title, {parse_day_first_date('reldate')}::VARCHAR",
        ),
        (
            "sales_title_date",
            "sales_raw",
            f"title, {parse_day_first_date('date_normalized')}::VARCHAR",
        ),
        (
            "user_review",
            "userreviews_raw",
            f"url, reviewer, {parse_day_first_date('datep')}::VARCHAR",
        ),
        (
            "expert_review",
            "expertreviews_raw",
            f"url, reviewer_normalized, {parse_day_first_date('date_normalized')}::VARCHAR",
        ),
    ]
)

CANDIDATE_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{key}' AS candidate, coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_rows,
            count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
            coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
            coalesce(max(n) FILTER (whole), 0) AS largest_group, null_rows + surplus_rows = 0 AS is_key
        FROM (
            SELECT count(*) AS n, {" AND ".join(f"{column} IS NOT NULL" for column in key.split(","))} AS whole
            FROM (SELECT * REPLACE ({parse_day_first_date("datep")} AS datep) FROM userreviews_raw) GROUP BY {key}
        )"""
    for key in [
        "url",
        "url,reviewer",
        "url,reviewer,datep",
        "url,reviewer,datep,idvscore",
    ]
)

MISSING_FILMS = f"""
    SELECT table_name, film_ref, reldate, count(*) AS orphan_rows FROM (
        SELECT 'sales_raw' AS table_name, title AS film_ref, reldate
        FROM (SELECT title, {parse_day_first_date("date_normalized")} AS reldate FROM sales_raw)
        ANTI JOIN movie USING (title, reldate) WHERE reldate IS NOT NULL
        UNION ALL SELECT 'userreviews_raw', url, NULL FROM userreviews_raw ANTI JOIN movie USING (url)
        UNION ALL SELECT 'expertreviews_raw', url, NULL FROM expertreviews_raw ANTI JOIN movie USING (url)
    ) WHERE film_ref IS NOT NULL GROUP BY ALL
"""

REVIEW_OUTCOMES = f"""
    WITH staged AS (
        SELECT *, {parse_day_first_date("written")} AS day FROM (
            SELECT 'user' AS feed, url, reviewer AS author, datep AS written FROM userreviews_raw
            UNION ALL SELECT 'critic', url, reviewer_normalized, date_normalized FROM expertreviews_raw
        )
    ), known AS (
        SELECT 'user' AS feed, movie_id, reviewer AS author, datep AS day, true AS is_stored FROM user_reviews
        UNION SELECT 'critic', movie_id, reviewer_normalized, review_date, true FROM expert_reviews
    ), judged AS (
        SELECT feed, CASE WHEN url || author || written IS NULL THEN 'missing_key' WHEN day IS NULL THEN 'bad_date'
            WHEN movie_id IS NULL THEN 'unknown_film' WHEN is_stored THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY feed, movie_id, author, day) = 1 THEN 'inserted'
            ELSE 'repeated' END AS outcome, 1 AS one
        FROM staged LEFT JOIN movie USING (url) LEFT JOIN known USING (feed, movie_id, author, day)
    )
    SELECT feed, outcome, count(one) AS n FROM (
        SELECT feed,
            unnest(['missing_key', 'bad_date', 'unknown_film', 'already_stored', 'inserted', 'repeated']) AS outcome
        FROM (VALUES ('user'), ('critic')) feeds(feed)
    ) LEFT JOIN judged USING (feed, outcome) GROUP BY ALL
"""


def _unpivot_sql(table: str, columns: str = "* EXCLUDE (one)") -> str:
    """Build an unpivot query. ``one`` flags real values; a padding row preserves the columns of an empty table."""
    return f"""SELECT '{table}' AS table_name, column_name, value, one
        FROM (SELECT *, 1 AS one FROM {table} UNION ALL BY NAME SELECT NULL AS one)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))"""


_STAGED_CELLS = " UNION ALL ".join(_unpivot_sql(feed.table) for feed in FEEDS)

COLUMN_PROFILES = rf"""
    SELECT table_name, column_name, 'string' AS data_type, count(one) AS row_count, count(value) AS non_null,
        row_count - non_null AS null_count, 0::BIGINT AS non_finite,
        count(*) FILTER (upper(trim(value, ' ')) IN ('', 'NULL', '\N')) AS token_count
    FROM ({_STAGED_CELLS} UNION ALL {_unpivot_sql("expert_reviews_full", "url, reviewer, datep, rev")}) GROUP BY 1, 2
    UNION ALL
    SELECT table_name, column_name, 'float', count(one), count(*) FILTER (isfinite(value)), count(one) - count(value),
        count(*) FILTER (NOT isfinite(value)), 0
    FROM ({_unpivot_sql("expert_reviews_full", "* EXCLUDE (one, url, reviewer, datep, rev)")}) GROUP BY 1, 2
"""

TEXT_SUMMARIES = f"""
    SELECT table_name, column_name, sum(times)::BIGINT AS n, count(value) AS n_distinct,
        first(value ORDER BY times DESC, value) AS top_value, nullif(max(times), 0) AS top_count
    FROM (SELECT table_name, column_name, value, count(value) AS times FROM ({_STAGED_CELLS}) GROUP BY ALL) GROUP BY ALL
"""

SCORE_COUNTS = """
    SELECT table_name, idvscore, count(*) AS n FROM (
        SELECT 'expert_reviews_full' AS table_name, TRY_CAST(round(idvscore::DOUBLE, 2) AS DECIMAL(14,2)) AS idvscore
        FROM expert_reviews_full
        UNION ALL SELECT 'expert_reviews', idvscore FROM expert_reviews
        UNION ALL SELECT 'user_reviews', idvscore FROM user_reviews
    ) GROUP BY ALL
"""

URL_GROUPS = f"""
    WITH RECURSIVE listings AS (
        SELECT url, title, reldate FROM movie
        UNION SELECT url, title, {parse_day_first_date("reldate")} AS day FROM metaclean_raw
        WHERE url != '' AND title != '' AND day IS NOT NULL
    ), links AS (
        SELECT a.url, b.url AS other FROM listings a JOIN listings b USING (title, reldate)
    ), reach(url, other) AS (
        SELECT url, other FROM links
        UNION SELECT reach.url, links.other FROM reach JOIN links ON links.url = reach.other
    )
    SELECT url, min(other) AS group_url, count(*) AS group_size,
        count(*) FILTER (other IN (SELECT url FROM movie)) AS stored_films
    FROM reach GROUP BY url
"""


def _comparison_queries(
    table: str, row_id: str, feed: str, join_condition: str, **column_exprs: str
) -> list[str]:
    return [
        f"""SELECT '{table}' AS table_name, s.{row_id} AS row_id, s.movie_id, '{column}' AS column_name,
            s.{column}::DECIMAL(14, 2) AS stored_value, ({expr})::DECIMAL(14, 2) AS delivered_value
        FROM {table} s JOIN movie f USING (movie_id) JOIN {feed} r ON {join_condition}"""
        for column, expr in column_exprs.items()
    ]


_COMPARISON_QUERIES = [
    *_comparison_queries(
        *(
            "performance",
            "movie_id",
            "sales_raw",
            f"r.title = f.title AND reldate = {parse_strict_dmy('date_normalized')}",
        ),
        production_budget=parse_money("r.production_budget"),
        worldwide_box_office=parse_money("r.worldwide_box_office"),
        opening_weekend_revenue=parse_money("opening_weekend"),
    ),
    *_comparison_queries(
        *(
            "distribution",
            "movie_id",
            "sales_raw",
            f"r.title = f.title AND reldate = {parse_day_first_date('date_normalized')}",
        ),
        opening_weekend_revenue=parse_money("opening_weekend"),
        theatre_count=parse_count("r.theatre_count"),
        avg_run_per_theatre=parse_money("r.avg_run_per_theatre"),
    ),
    *_comparison_queries(
        *("user_reviews", "review_id", "userreviews_raw"),
        f"r.url = f.url AND r.reviewer = s.reviewer AND s.datep = {parse_day_first_date('r.datep')}",
        idvscore=parse_integer("r.idvscore"),
    ),
    *_comparison_queries(
        *("expert_reviews", "expert_review_id", "expertreviews_raw"),
        f"""r.url = f.url AND r.reviewer_normalized = s.reviewer_normalized
            AND review_date = {parse_day_first_date("date_normalized")}""",
        idvscore=parse_integer("r.idvscore"),
    ),
]
COMPARED_CELLS = f"SELECT * FROM ({' UNION ALL '.join(_COMPARISON_QUERIES)}) WHERE delivered_value IS NOT NULL"
DELIVERY_DIFFERENCES = f"""SELECT *, count(*) AS staged_rows FROM ({COMPARED_CELLS})
WHERE delivered_value IS DISTINCT FROM stored_value GROUP BY ALL"""
