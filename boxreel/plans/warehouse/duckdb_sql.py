"""DuckDB reference queries that independently verify the warehouse jobs' results. Newly assigned ids are excluded."""

from string import ascii_lowercase, ascii_uppercase

from boxreel.functions.duckdb_sql import (
    parse_day_first_date,
    parse_integer,
    parse_money,
    parse_month_name_date,
    parse_strict_dmy,
    parse_lenient_dmy,
    parse_count,
)
from boxreel.plans.quality.duckdb_sql import COMPARED_CELLS

_CONTROL_COLUMNS = {
    "movie": "0",
    "performance": "production_budget",
    "distribution": "theatre_count",
    "user_reviews": "idvscore",
    "expert_reviews": "idvscore",
}


def child_loads_sql(
    films: str,
    keep_existing: bool,
    user_date_expr: str = parse_day_first_date("r.datep"),
    again: bool = False,
) -> str:
    """Build the ``loaded_<table>`` CTEs: each child table after a load against ``films``, with an ``is_new`` flag.

    With ``again``, build ``reloaded_<table>`` CTEs that apply a second load on top of those.
    """
    source_prefix, target_prefix = (
        ("loaded_", "reloaded_") if again else ("", "loaded_")
    )

    def build_merge_cte(
        table: str, key_columns: str, value_columns: str, incoming_sql: str
    ) -> str:
        existing_sql = f"(SELECT * FROM {source_prefix}{table} WHERE {keep_existing})"
        return f"""{target_prefix}{table} AS (
            SELECT {key_columns}, {value_columns}, false AS is_new FROM {existing_sql}
            UNION ALL SELECT {key_columns}, {value_columns}, true FROM ({incoming_sql}) ANTI JOIN {existing_sql} USING ({key_columns})
            QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {value_columns}) = 1
        )"""

    def build_sales_sql(date_expr: str) -> str:
        return f"""SELECT movie_id, {parse_money("production_budget")} AS production_budget,
                {parse_money("worldwide_box_office")} AS worldwide_box_office,
                {parse_money("opening_weekend")} AS opening_weekend_revenue, {parse_count("theatre_count")} AS theatre_count,
                {parse_money("avg_run_per_theatre")} AS avg_run_per_theatre
            FROM sales_raw r JOIN {films} f ON f.title = r.title AND f.reldate = {date_expr}"""

    user_reviews_sql = f"""SELECT * FROM (
            SELECT movie_id, reviewer, {user_date_expr} AS datep, {parse_integer("idvscore")} AS idvscore
            FROM userreviews_raw r JOIN {films} USING (url)
        ) WHERE reviewer IS NOT NULL AND datep IS NOT NULL"""
    critic_reviews_sql = f"""SELECT movie_id, reviewer, reviewer_normalized, {parse_day_first_date("date_normalized")} AS review_date,
            {parse_integer("idvscore")} AS idvscore
        FROM expertreviews_raw JOIN {films} USING (url)
        WHERE reviewer_normalized IS NOT NULL AND review_date IS NOT NULL"""
    performance_columns = (
        "production_budget, worldwide_box_office, opening_weekend_revenue"
    )
    distribution_columns = "opening_weekend_revenue, theatre_count, avg_run_per_theatre"
    return ", ".join(
        [
            build_merge_cte(
                "performance",
                "movie_id",
                performance_columns,
                build_sales_sql(parse_strict_dmy("date_normalized")),
            ),
            build_merge_cte(
                "distribution",
                "movie_id",
                distribution_columns,
                build_sales_sql(parse_day_first_date("date_normalized")),
            ),
            build_merge_cte(
                "user_reviews",
                "movie_id, reviewer, datep",
                "idvscore",
                user_reviews_sql,
            ),
            build_merge_cte(
                "expert_reviews",
                "movie_id, reviewer_normalized, review_date",
                "idvscore, reviewer",
                critic_reviews_sql,
            ),
        ]
    )


def film_load_sql(keep_existing: bool) -> str:
    """Build the ``loaded_movie`` CTE: the film table after a load, with ``status`` and ``is_new`` columns."""
    return f"""stored_films AS (SELECT * FROM movie WHERE {keep_existing}),
    candidates AS (
        SELECT DISTINCT url, title, {parse_day_first_date("reldate")} AS day FROM metaclean_raw
        WHERE url != '' AND title != '' AND day IS NOT NULL
    ), accepted AS (
        SELECT * FROM candidates c
        WHERE (SELECT count(*) FROM candidates o WHERE o.url = c.url) = 1
            AND NOT EXISTS (FROM candidates o WHERE o.url != c.url AND o.title = c.title AND o.day = c.day)
            AND NOT EXISTS (FROM stored_films o WHERE o.url != c.url AND o.title = c.title AND o.reldate = c.day)
    ), loaded_movie AS (
        SELECT coalesce(movie_id, coalesce(max(movie_id) OVER (), 0) + row_number() OVER (ORDER BY url)) AS movie_id,
            url, coalesce(a.title, s.title) AS title, coalesce(a.day, s.reldate) AS reldate,
            CASE WHEN s.movie_id IS NULL THEN 'inserted' WHEN a.title != s.title OR a.day != s.reldate THEN 'updated'
                ELSE 'unchanged' END AS status, s.movie_id IS NULL AS is_new
        FROM stored_films s FULL JOIN accepted a USING (url)
    )"""


MERGED_FILMS = (
    f"WITH {film_load_sql(True)} SELECT url, title, reldate, status FROM loaded_movie"
)
MERGED_PERFORMANCE = (
    f"WITH {child_loads_sql('movie', True)} SELECT * FROM loaded_performance"
)
MERGED_DISTRIBUTION = (
    f"WITH {child_loads_sql('movie', True)} SELECT * FROM loaded_distribution"
)
MERGED_USER_REVIEWS = (
    f"WITH {child_loads_sql('movie', True)} SELECT * FROM loaded_user_reviews"
)
MERGED_EXPERT_REVIEWS = (
    f"WITH {child_loads_sql('movie', True)} SELECT * FROM loaded_expert_reviews"
)

LOAD_SUMMARY = (
    f"WITH {film_load_sql(True)}, {child_loads_sql('loaded_movie', True)} "
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT is_new) AS rows_before,
            count(*) FILTER (is_new) AS rows_inserted,
            count(*) FILTER ({"status = 'updated'" if table == "movie" else "false"}) AS rows_updated,
            count(*) AS rows_after, count(DISTINCT movie_id) AS films,
            coalesce(sum({control_column}), 0)::DECIMAL(38,2) AS value_sum
        FROM loaded_{table}""" for table, control_column in _CONTROL_COLUMNS.items()
    )
)

NATURAL_KEY_TOTALS = f"""
    WITH loaded_movie AS (
        SELECT row_number() OVER (ORDER BY url) AS movie_id, *
        FROM (SELECT DISTINCT url, title, {parse_day_first_date("reldate")} AS reldate FROM metaclean_raw WHERE url IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY url) = 1
            AND (title IS NULL OR reldate IS NULL OR count(*) OVER (PARTITION BY title, reldate) = 1)
    ), {child_loads_sql("loaded_movie", False, parse_lenient_dmy("r.datep"))}
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT movie_id) AS films,
            coalesce(sum({control_column}), 0)::DECIMAL(38,2) AS value_sum
        FROM loaded_{table}"""
    for table, control_column in _CONTROL_COLUMNS.items()
)

RENUMBERED_ROWS = """
    SELECT table_name, row_id, movie_id AS old_movie_id, place AS movie_id FROM (
        SELECT 'movie' AS table_name, movie_id AS row_id, movie_id FROM movie
        UNION ALL SELECT 'performance', movie_id, movie_id FROM performance
        UNION ALL SELECT 'distribution', movie_id, movie_id FROM distribution
        UNION ALL SELECT 'user_reviews', review_id, movie_id FROM user_reviews
        UNION ALL SELECT 'expert_reviews', expert_review_id, movie_id FROM expert_reviews
    ) JOIN (SELECT movie_id, row_number() OVER (ORDER BY reldate, movie_id) AS place FROM movie) USING (movie_id)
"""

DELETE_ELIGIBILITY = """
    SELECT movie_id,
        (SELECT count(*) FROM performance c WHERE c.movie_id = m.movie_id) AS performance_rows,
        (SELECT count(*) FROM distribution c WHERE c.movie_id = m.movie_id) AS distribution_rows,
        (SELECT count(*) FROM user_reviews c WHERE c.movie_id = m.movie_id) AS user_review_rows,
        (SELECT count(*) FROM expert_reviews c WHERE c.movie_id = m.movie_id) AS expert_review_rows,
        movie_id NOT IN (
            SELECT movie_id FROM performance UNION SELECT movie_id FROM distribution
            UNION SELECT movie_id FROM user_reviews UNION SELECT movie_id FROM expert_reviews
        ) AS deleted
    FROM movie m WHERE reldate < DATE '2005-01-01'
"""

SALES_WITH_REMOVAL_FLAG = "SELECT *, date_normalized IS NULL AS removed FROM sales_raw"

REPAIRED_REVIEWS = f"""
    SELECT url, reviewer, rev, {parse_month_name_date("datep")} AS datep,
        coalesce(TRY_CAST(round(idvscore::DOUBLE, 2) AS DECIMAL(5,2)), 0)::DECIMAL(5,2) AS idvscore
    FROM expert_reviews_full
"""

ARCHIVE_INDEX = f"WITH {child_loads_sql('movie', True)} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, strftime({date_column}, '%Y-%m') AS month,
            CASE WHEN NOT bool_or(is_new) THEN 'unchanged' WHEN bool_and(is_new) THEN 'created' ELSE 'extended' END
                AS status, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_inserted,
            count(DISTINCT movie_id) AS films, min({date_column}) AS first_date, max({date_column}) AS last_date,
            count(idvscore) AS scored_rows, coalesce(sum(idvscore), 0)::BIGINT AS score_sum
        FROM loaded_{table} GROUP BY month"""
    for table, date_column in {
        "user_reviews": "datep",
        "expert_reviews": "review_date",
    }.items()
)

CORRECTED_CELLS = f"""
    SELECT table_name, row_id, movie_id, column_name, count(DISTINCT delivered_value) AS candidates,
        CASE WHEN candidates > 1 THEN 'disputed' WHEN stored_value IS NULL THEN 'filled' ELSE 'corrected' END AS action,
        stored_value AS old_value, IF(candidates > 1, stored_value, min(delivered_value)) AS new_value
    FROM ({COMPARED_CELLS}) GROUP BY table_name, row_id, movie_id, column_name, stored_value
    HAVING bool_or(delivered_value IS DISTINCT FROM stored_value)
"""


def _normalize_title(title: str) -> str:
    return rf"regexp_replace(lower(strip_accents({title})), '[^\pL\pN]', '', 'g')"


def _normalize_url(url: str) -> str:
    return f"translate(rtrim(split_part(trim({url}, ' '), '?', 1), '/'), '{ascii_uppercase}', '{ascii_lowercase}')"


# Two strings are within edit distance 1 if they match before and after some character of the longer one.
RECOVERED_ROWS = f"""
    WITH {child_loads_sql("movie", True)}, lost_reports AS (
        SELECT *, {_normalize_title("title")} AS a
        FROM (SELECT title, {parse_day_first_date("date_normalized")} AS reldate FROM sales_raw
            EXCEPT SELECT title, reldate FROM movie)
    ), other_names AS (
        SELECT r.title, r.reldate, min(movie_id) AS movie_id
        FROM lost_reports r JOIN (SELECT *, {_normalize_title("title")} AS b FROM movie) f ON abs(r.reldate - f.reldate) <= 14
        WHERE a != '' AND b != '' AND list_bool_or([
            a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:]) FOR i IN range(len(a) + 1)
        ])
        GROUP BY ALL HAVING count(*) = 1
        UNION ALL BY NAME
        SELECT r.url, min(movie_id) AS movie_id
        FROM (SELECT url FROM userreviews_raw UNION SELECT url FROM expertreviews_raw EXCEPT SELECT url FROM movie) r
        JOIN movie f ON {_normalize_url("r.url")} = nullif({_normalize_url("f.url")}, '') GROUP BY ALL HAVING count(*) = 1
    ), {child_loads_sql("other_names", True, again=True)}
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, movie_id, {reviewer_column} AS reviewer, {date_column} AS review_date,
        [{numeric_columns}]::DECIMAL(14,2)[] AS figures FROM reloaded_{table} WHERE is_new"""
    for table, reviewer_column, date_column, numeric_columns in [
        (
            "performance",
            "NULL",
            "NULL",
            "production_budget, worldwide_box_office, opening_weekend_revenue",
        ),
        (
            "distribution",
            "NULL",
            "NULL",
            "opening_weekend_revenue, theatre_count, avg_run_per_theatre",
        ),
        ("user_reviews", "reviewer", "datep", "idvscore"),
        ("expert_reviews", "reviewer_normalized", "review_date", "idvscore"),
    ]
)
