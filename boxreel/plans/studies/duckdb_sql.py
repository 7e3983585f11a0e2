"""DuckDB reference queries for independently validating the study results."""

from boxreel.functions.duckdb_sql import (
    average_rank,
    correlation_p_value,
    parse_money,
    pearson,
    parse_count,
)
from boxreel.plans.warehouse.duckdb_sql import child_loads_sql
from boxreel.plans.ingest.duckdb_sql import clean_text_sql


def _window_scores_sql(
    reviews_table: str, date_column: str, first_day: int, last_day: int, source: str
) -> str:
    return f"""SELECT movie_id, avg(idvscore) AS {source}score_mean, count(*) AS {source}s_n
        FROM {reviews_table} JOIN movie USING (movie_id)
        WHERE idvscore IS NOT NULL AND {date_column} - reldate BETWEEN {first_day} AND {last_day} GROUP BY movie_id"""


CRITIC_WINDOW_SCORES = _window_scores_sql(
    "expert_reviews", "review_date", -7, 3, "critic"
)
USER_WINDOW_SCORES = _window_scores_sql("user_reviews", "datep", 4, 28, "user")

CHANGED_USER_SCORES = f"""
    WITH {child_loads_sql("movie", True)}
    SELECT movie_id, coalesce(old.users_n, 0) AS old_n, old.userscore_mean AS old_mean,
        new.users_n AS new_n, new.userscore_mean AS new_mean
    FROM ({_window_scores_sql("loaded_user_reviews", "datep", 4, 28, "user")}) new
    LEFT JOIN ({USER_WINDOW_SCORES}) old USING (movie_id) WHERE old_n != new_n
"""

SCORES_BY_DAY = """
    SELECT source, CAST(day - reldate AS INTEGER) AS day_offset, count(*) AS reviews, count(DISTINCT movie_id) AS films,
        avg(idvscore) AS mean_score, sum(sum(idvscore)) OVER so_far / sum(count(*)) OVER so_far AS running_mean,
        sum(count(*)) OVER so_far / sum(count(*)) OVER (PARTITION BY source) AS running_share
    FROM (
        SELECT 'user' AS source, movie_id, datep AS day, idvscore FROM user_reviews
        UNION ALL SELECT 'critic', movie_id, review_date, idvscore FROM expert_reviews
    ) JOIN movie USING (movie_id)
    WHERE idvscore IS NOT NULL GROUP BY source, day_offset WINDOW so_far AS (PARTITION BY source ORDER BY day_offset)
"""

FILM_OVERVIEW = """
    SELECT movie_id, opening AS opening_weekend_revenue, opening / nullif(theatre_count, 0) AS opening_per_theatre,
        worldwide / nullif(theatre_count, 0) AS worldwide_per_theatre,
        CASE WHEN worldwide / nullif(opening, 0) > 0 THEN worldwide / opening END AS multiplier,
        coalesce(c.n, 0) AS critics_n, coalesce(u.n, 0) AS users_n, c.mean AS criticscore_mean,
        u.mean AS userscore_mean, u.middle AS userscore_median
    FROM (
        SELECT movie_id, theatre_count, worldwide_box_office AS worldwide,
            coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue) AS opening
        FROM movie LEFT JOIN performance p USING (movie_id) LEFT JOIN distribution d USING (movie_id)
    )
    LEFT JOIN (
        SELECT movie_id, count(idvscore) AS n, avg(idvscore) AS mean FROM expert_reviews GROUP BY 1
    ) c USING (movie_id)
    LEFT JOIN (
        SELECT movie_id, count(idvscore) AS n, avg(idvscore) AS mean, median(idvscore) AS middle
        FROM user_reviews GROUP BY 1
    ) u USING (movie_id)
"""

_CORRELATION_TEST_COLUMNS = (
    f"n, r, IF(n = 2 AND r IS NOT NULL, 1, {correlation_p_value('r', 'n - 2')}) AS p"
)


def _budget_figures_sql(prefix: str = "") -> str:
    return f"""SELECT movie_id, production_budget, theatre_count, avg_run_per_theatre,
            coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue) AS opening_weekend_revenue,
            p.opening_weekend_revenue AS owr_perf
        FROM {prefix}performance p JOIN {prefix}distribution d USING (movie_id) WHERE production_budget IS NOT NULL"""


_OUTCOMES = ["theatre_count", "opening_weekend_revenue", "avg_run_per_theatre"]


def budget_tests_sql(prefix: str = "") -> str:
    """Build SQL for the three budget correlation tests on ``<prefix>performance`` and ``<prefix>distribution``."""
    return " UNION ALL ".join(
        f"""SELECT '{y}' AS variable, {_CORRELATION_TEST_COLUMNS}
            FROM (SELECT count({y}) AS n, {pearson("production_budget", y)} AS r FROM ({_budget_figures_sql(prefix)}))"""
        for y in _OUTCOMES
    )


BUDGET_TESTS = budget_tests_sql()


def pearson_and_spearman_sql(points_sql: str, group_by: str) -> str:
    """Build SQL that computes n, pearson_r and spearman_r for each group of (x, y) points."""
    partition_by = f"{group_by}, x + y IS NULL"
    return f"""SELECT {group_by}, count(x + y) AS n, {pearson("x", "y")} AS pearson_r,
            {pearson("rank_x + 0 * (x + y)", "rank_y")} AS spearman_r
        FROM (SELECT *, {average_rank("x", partition_by)} AS rank_x, {average_rank("y", partition_by)} AS rank_y FROM ({points_sql}))
        GROUP BY {group_by}"""


_FIGURE_PAIRS = " UNION ALL ".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM figures"
    for x in ["production_budget", *_OUTCOMES]
    for y in ["production_budget", *_OUTCOMES]
)
BUDGET_MATRICES = f"""
    WITH figures AS (
        SELECT * FROM ({_budget_figures_sql()}) WHERE coalesce({", ".join(_OUTCOMES)}) IS NOT NULL
        UNION ALL BY NAME SELECT NULL AS movie_id
    )
    SELECT unnest(['pearson', 'spearman']) AS method, col_x, col_y, n,
        round_even(unnest([pearson_r, spearman_r]), 3) AS r
    FROM ({pearson_and_spearman_sql(_FIGURE_PAIRS, "col_x, col_y")})
"""

GENRE_CORRELATIONS = pearson_and_spearman_sql(
    f"""SELECT CASE WHEN upper(trim(genre, ' ')) NOT IN ('', 'NULL') THEN trim(genre, ' ') ELSE 'unknown' END AS genre,
            unnest(['theatre_count', 'opening_weekend', 'avg_run_per_theatre']) AS variable,
            {parse_money("production_budget")}::DOUBLE AS x,
            unnest([
                {parse_count("theatre_count")}, {parse_money("opening_weekend")}, {parse_money("avg_run_per_theatre")}
            ])::DOUBLE AS y
        FROM (SELECT DISTINCT * FROM sales_raw)""",
    "genre, variable",
)

CRITIC_DATASET = f"""
    SELECT movie_id, url, title, reldate, theatre_count, opening_weekend_revenue, production_budget, criticscore_mean,
        ln(theatre_count) AS log_theatre_count, ln(opening_weekend_revenue) AS log_opening_weekend_revenue,
        ln(production_budget) AS log_production_budget
    FROM movie JOIN ({_budget_figures_sql()}) USING (movie_id)
    JOIN (SELECT movie_id, avg(idvscore) AS criticscore_mean FROM expert_reviews GROUP BY 1) USING (movie_id)
    WHERE criticscore_mean IS NOT NULL AND theatre_count > 0 AND opening_weekend_revenue > 0 AND production_budget > 0
"""

_OPENING_COLUMNS = [
    "criticscore_mean",
    "log_theatre_count",
    "log_opening_weekend_revenue",
    "log_production_budget",
]
_SUSTAINING_COLUMNS = [
    "userscore_mean",
    "log_avg_run_per_theatre",
    "log_mult_after_opening",
    "log_production_budget",
]

CRITIC_GRID = f"WITH films AS ({CRITIC_DATASET}) " + " UNION ALL ".join(
    f"SELECT '{x}' AS variable, {', '.join(f'{pearson(x, y)} AS {y}' for y in _OPENING_COLUMNS)} FROM films"
    for x in _OPENING_COLUMNS
)

RELEASE_DATASET = f"""
    SELECT movie_id, url, title, reldate, theatre_count, d.opening_weekend_revenue AS owr_dist, avg_run_per_theatre,
        production_budget, worldwide_box_office, p.opening_weekend_revenue AS owr_perf,
        criticscore_mean, critics_n, userscore_mean, users_n, d.opening_weekend_revenue,
        worldwide_box_office::DOUBLE / owr_dist AS mult_after_opening, ln(theatre_count) AS log_theatre_count,
        ln(owr_dist) AS log_opening_weekend_revenue, ln(production_budget) AS log_production_budget,
        ln(avg_run_per_theatre) AS log_avg_run_per_theatre, ln(mult_after_opening) AS log_mult_after_opening
    FROM movie JOIN distribution d USING (movie_id) JOIN performance p USING (movie_id)
    LEFT JOIN ({CRITIC_WINDOW_SCORES}) USING (movie_id) LEFT JOIN ({USER_WINDOW_SCORES}) USING (movie_id)
    WHERE theatre_count > 0 AND owr_dist > 0 AND avg_run_per_theatre > 0 AND production_budget > 0
        AND worldwide_box_office > 0 AND owr_perf IS NOT NULL
"""

RELEASE_DATASET_PREVIEW = f"{RELEASE_DATASET} ORDER BY url, movie_id LIMIT 10"

RELEASE_MATRICES = f"WITH films AS ({RELEASE_DATASET}) " + " UNION ALL ".join(
    f"""SELECT '{block}' AS block, '{x}' AS col_x, '{y}' AS col_y, count(*) AS n, {pearson(x, y)} AS r
        FROM films WHERE {columns[0]} IS NOT NULL"""
    for block, columns in {
        "opening": _OPENING_COLUMNS,
        "sustaining": _SUSTAINING_COLUMNS,
    }.items()
    for x in columns
    for y in columns
)

CRITIC_RANKING = f"""
    SELECT col_y AS variable, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, col_y) AS INTEGER) AS rank,
        n, r, abs(r) AS abs_r
    FROM ({RELEASE_MATRICES}) WHERE col_x = 'criticscore_mean' AND col_y != col_x
"""

RELEASE_SUMMARIES = f"""
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        max(value) AS maximum
    FROM (
        SELECT COLUMNS(* EXCLUDE (movie_id, url, title, reldate))::DOUBLE
        FROM ({RELEASE_DATASET} UNION ALL BY NAME SELECT NULL AS movie_id)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)) GROUP BY column_name
"""

_STAGE_FILTERS = [
    "true",
    "theatre_count + d.opening_weekend_revenue IS NOT NULL",
    "production_budget + worldwide_box_office + p.opening_weekend_revenue IS NOT NULL",
    "avg_run_per_theatre IS NOT NULL",
    f"movie_id IN (SELECT movie_id FROM ({RELEASE_DATASET}))",
    f"movie_id IN (SELECT movie_id FROM ({CRITIC_WINDOW_SCORES}))",
    f"movie_id IN (SELECT movie_id FROM ({USER_WINDOW_SCORES}))",
]
_STAGE_COUNTS = " UNION ALL ".join(
    f"""SELECT {stage} AS stage, count(*) AS films, avg(production_budget) AS mean_budget
        FROM movie LEFT JOIN distribution d USING (movie_id) LEFT JOIN performance p USING (movie_id)
        WHERE {" AND ".join(_STAGE_FILTERS[:stage])}"""
    for stage in range(1, len(_STAGE_FILTERS) + 1)
)
RELEASE_ATTRITION = f"""
    SELECT stage, films, lag(films, 1, films) OVER (ORDER BY stage) - films AS lost, mean_budget FROM ({_STAGE_COUNTS})
"""

TRACK_RECORDS = rf"""
    WITH texts AS (
        SELECT url, 'actor' AS role, unnest(string_split({clean_text_sql("castt")}, ',')) AS text FROM metaclean_raw
        UNION ALL SELECT url, 'director', unnest(string_split({clean_text_sql("director")}, ',')) FROM metaclean_raw
        UNION ALL SELECT url, 'genre', unnest(string_split({clean_text_sql("genre")}, ',')) FROM metaclean_raw
        UNION ALL SELECT url, 'studio', {clean_text_sql("studio")} FROM metaclean_raw
    ), credits AS (
        SELECT DISTINCT movie_id, role, trim(regexp_replace(text, ' +', ' ', 'g'), ' ') AS name, reldate,
            IF(worldwide_box_office > 0, worldwide_box_office, NULL) AS revenue
        FROM texts JOIN movie USING (url) LEFT JOIN performance USING (movie_id)
        WHERE name NOT IN ('', 'NULL', 'null', 'N/A', '\N')
    )
    SELECT c.movie_id, c.role, c.name, count(e.movie_id) AS earlier_films, count(e.revenue) AS earlier_reported,
        avg(e.revenue) AS earlier_mean_worldwide
    FROM credits c LEFT JOIN credits e ON e.role = c.role AND e.name = c.name AND e.reldate < c.reldate GROUP BY ALL
"""
