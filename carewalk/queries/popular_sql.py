"""DuckDB SQL equivalents of the `popular` queries."""

from carewalk.queries import shared_sql as shared

_POPULAR_EDGES_CTE = f"""{shared.popular(5000)},
kept AS (
    SELECT r.user_id, r.follower_id, greatest(a.place, b.place) AS needed_size
    FROM referrals r JOIN popular a ON a.user_id = r.user_id
    JOIN popular b ON b.user_id = r.follower_id)"""

MOST_REFERRED_PROVIDERS = f"WITH {shared.popular(5000)} SELECT * FROM popular"

POPULAR_EDGES = f"WITH {_POPULAR_EDGES_CTE} SELECT user_id, follower_id FROM kept"

POPULAR_NAMES = f"""
WITH {shared.popular(5000)}, {shared.DIRECTORY}
SELECT npi_code, last_name
FROM popular JOIN directory ON npi_code = user_id JOIN taxonomy USING (taxonomy_code)
"""

POPULAR_RANKS = f"""
WITH RECURSIVE {_POPULAR_EDGES_CTE}, {shared.rank_steps("kept")} SELECT user_id, pagerank FROM ranks
"""

POPULAR_CUT_COVERAGE = f"""
WITH {_POPULAR_EDGES_CTE}
SELECT cut_size,
       (SELECT count(*) FROM popular WHERE place <= cut_size) AS n_members,
       (SELECT min(num_followers) FROM popular WHERE place <= cut_size) AS min_followers,
       (SELECT count(*) FROM kept WHERE needed_size <= cut_size) AS n_kept,
       (SELECT count(DISTINCT follower_id) FROM kept WHERE needed_size <= cut_size) AS n_nodes,
       (SELECT count(*) FROM kept WHERE needed_size <= cut_size)
           / (SELECT nullif(count(*), 0) FROM referrals) AS kept_share
FROM (VALUES (750), (1000), (5000)) sizes(cut_size)
"""

POPULAR_SHARED_REFERRERS = f"""
WITH {shared.popular(750)},
feeds AS (
    SELECT user_id, follower_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM referrals JOIN popular USING (user_id) WHERE follower_id IS NOT NULL
    GROUP BY user_id, follower_id),
scored AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM feeds a JOIN feeds b USING (follower_id) WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size)
SELECT user_id, other_id,
       row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, other_id)::INT AS place,
       n_shared, jaccard
FROM scored QUALIFY place <= 10
"""
