"""DuckDB equivalents of the `estimates` queries that have exact results."""

from carewalk.queries import shared_sql as shared

APPROX_SIMILAR_PROVIDERS = f"""
WITH {shared.COMPLETE},
feeds AS (
    SELECT user_id, follower_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM complete GROUP BY user_id, follower_id QUALIFY size >= 5)
SELECT a.user_id AS id_a, b.user_id AS id_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM feeds a JOIN feeds b USING (follower_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.4
"""
