"""DuckDB reference queries used to independently verify the results of the review analyses."""

from boxreel.functions.duckdb_sql import pearson
from boxreel.plans.studies.duckdb_sql import pearson_and_spearman_sql

CRITIC_PAIRS = f"""
    WITH latest AS (
        SELECT movie_id, reviewer_normalized AS critic, arg_max(idvscore, review_date)::BIGINT AS score
        FROM expert_reviews WHERE idvscore IS NOT NULL GROUP BY ALL
    )
    SELECT a.critic AS critic_a, b.critic AS critic_b, count(*) AS films, avg(a.score - b.score) AS mean_gap,
        avg(abs(a.score - b.score)) AS mean_abs_gap, round({pearson("a.score", "b.score")}, 9) AS r
    FROM latest a JOIN latest b USING (movie_id) WHERE a.critic < b.critic GROUP BY 1, 2 HAVING films >= 5
"""

_FEATURE_POINTS = """
    SELECT feature, CASE WHEN isfinite(value) THEN value::DOUBLE END AS x,
        CASE WHEN isfinite(idvscore) THEN idvscore::DOUBLE END AS y
    FROM (SELECT * FROM expert_reviews_full UNION ALL BY NAME SELECT NULL AS url)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (url, idvscore, reviewer, datep, rev)))
"""
FEATURE_RANKING = f"""
    SELECT feature,
        CAST(row_number() OVER (ORDER BY round(abs(spearman_r), 9) DESC NULLS LAST, feature) AS INTEGER) AS rank,
        n, spearman_r, pearson_r
    FROM ({pearson_and_spearman_sql(_FEATURE_POINTS, "feature")})
"""
