"""DuckDB reference queries that independently verify the streaming jobs' final results.

Columns that depend on arrival order are excluded.
"""

from boxreel.functions.duckdb_sql import parse_day_first_date, parse_integer
from boxreel.plans.studies.duckdb_sql import (
    CRITIC_WINDOW_SCORES,
    USER_WINDOW_SCORES,
    budget_tests_sql,
)
from boxreel.plans.warehouse.duckdb_sql import MERGED_USER_REVIEWS

_LISTINGS = f"""
    SELECT DISTINCT url, title, {parse_day_first_date("reldate")} AS day FROM metaclean_raw
    WHERE url != '' AND title != '' AND day IS NOT NULL
"""

BOTH_WINDOW_SCORES = f"SELECT * FROM ({CRITIC_WINDOW_SCORES}) FULL JOIN ({USER_WINDOW_SCORES}) USING (movie_id)"

FINAL_BUDGET_TESTS = budget_tests_sql()

ADDED_REVIEW_KEYS = (
    f"SELECT movie_id, reviewer, datep FROM ({MERGED_USER_REVIEWS}) WHERE is_new"
)

LISTED_VERSIONS = f"""
    SELECT url, count(day) AS versions, count(movie_id) = 0 AS is_new
    FROM movie FULL JOIN ({_LISTINGS}) USING (url) GROUP BY url
"""

REVIEWED_URLS = f"""
    SELECT url, CASE WHEN url IN (SELECT url FROM movie) THEN 'stored'
        WHEN url IN (SELECT url FROM ({_LISTINGS})) THEN 'released' ELSE 'waiting' END AS status,
        count(*) AS reviews, min(day) AS first_date, max(day) AS last_date
    FROM (SELECT DISTINCT url, reviewer_normalized, {parse_day_first_date("date_normalized")} AS day FROM expertreviews_raw)
    WHERE url IS NOT NULL AND reviewer_normalized IS NOT NULL AND day IS NOT NULL GROUP BY url
"""

WEEKLY_REVIEWS = f"""
    SELECT url, date_trunc('week', day)::DATE AS week_start, count(*) AS reviews, count(score) AS scored,
        avg(score) AS mean_score
    FROM (
        SELECT url, reviewer, {parse_day_first_date("datep")} AS day, min({parse_integer("idvscore")}) AS score
        FROM userreviews_raw GROUP BY ALL
    )
    WHERE url IS NOT NULL AND reviewer IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""
