"""DuckDB SQL equivalents of the `standings` queries."""

from carewalk.queries import shared_sql as shared

_STORED_RANKS_CTE = """
stored AS (
    SELECT *, row_number() OVER (ORDER BY pagerank DESC, user_id) <= 750 AS in_top
    FROM saved_ranks WHERE user_id IS NOT NULL AND pagerank IS NOT NULL)"""

RANK_LEAGUE_TABLE = """
SELECT row_number() OVER league AS place, user_id, pagerank,
       if(pagerank IS NULL, NULL, sum(pagerank) OVER league / sum(pagerank) OVER ())
           AS running_share
FROM saved_ranks WHERE user_id IS NOT NULL
WINDOW league AS (ORDER BY pagerank DESC NULLS LAST, user_id)
"""

TOP_PROVIDERS_PER_STATE = f"""
WITH RECURSIVE {shared.rank_steps()}, {shared.STATES}
SELECT doc_state,
       row_number() OVER (
           PARTITION BY doc_state ORDER BY {shared.round_to_ten_digits("pagerank")} DESC, user_id)::INT
           AS place,
       user_id, pagerank
FROM ranks JOIN states ON id = user_id WHERE pagerank IS NOT NULL QUALIFY place <= 10
"""

RANK_PERCENTILE_AMONG_PEERS = f"""
WITH {shared.SPECIALTIES}
SELECT user_id, classification, count(*) OVER peers AS n_peers,
       (rank() OVER (PARTITION BY classification ORDER BY pagerank) - 1) / n_peers AS share_below,
       pagerank / median(pagerank) OVER peers AS times_median
FROM saved_ranks JOIN specialties ON id = user_id
WHERE pagerank IS NOT NULL AND classification IS NOT NULL
WINDOW peers AS (PARTITION BY classification)
"""

RANK_BY_TAXONOMY = f"""
WITH RECURSIVE {shared.rank_steps()}, {shared.SPECIALTIES},
classified AS (
    SELECT pair[1] AS provider_type, pair[2] AS classification, pagerank
    FROM ranks JOIN specialties ON id = user_id WHERE pair IS NOT NULL)
SELECT provider_type, classification, count(*) AS n_nodes, count(pagerank) AS n_ranked,
       sum(pagerank) AS total_rank
FROM classified GROUP BY ROLLUP (provider_type, classification)
"""

RANK_MOVERS = f"""
WITH RECURSIVE {shared.rank_steps()}
SELECT user_id, s.pagerank AS old_rank, r.pagerank AS new_rank,
       rank() OVER (ORDER BY {shared.round_to_ten_digits("s.pagerank")} DESC) AS old_place,
       rank() OVER (ORDER BY {shared.round_to_ten_digits("r.pagerank")} DESC) AS new_place,
       old_place - new_place AS places_gained
FROM saved_ranks s JOIN ranks r USING (user_id)
WHERE s.pagerank IS NOT NULL AND r.pagerank IS NOT NULL
"""

RANK_VERSUS_DEGREE = f"""
WITH RECURSIVE {shared.rank_steps()},
measured AS (
    SELECT user_id, {shared.round_to_ten_digits("pagerank")} AS score, count(*) AS degree
    FROM ranks JOIN referrals USING (user_id) WHERE pagerank IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS x,
           rank() OVER (ORDER BY degree) + (count(*) OVER (PARTITION BY degree) - 1) / 2 AS y,
           row_number() OVER (ORDER BY score DESC, user_id) <= 750
               AND row_number() OVER (ORDER BY degree DESC, user_id) <= 750 AS in_both
    FROM measured)
SELECT count(*) AS n_providers, nullif(corr(x, y), 'NaN') AS spearman,
       count(*) FILTER (in_both) AS top_overlap
FROM placed
"""

RANK_TOP_CONTRIBUTORS = f"""
WITH {_STORED_RANKS_CTE},
shares AS (
    SELECT unnest(following_ids) AS target, user_id AS follower_id,
           pagerank / list_count(following_ids) AS part
    FROM stored),
contributions AS (
    SELECT user_id, follower_id, sum(part) AS contribution
    FROM shares JOIN stored ON user_id = target WHERE in_top GROUP BY ALL)
SELECT user_id, follower_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY {shared.round_to_ten_digits("contribution")} DESC, follower_id)::INT
           AS place,
       contribution, contribution / sum(contribution) OVER (PARTITION BY user_id) AS share
FROM contributions QUALIFY place <= 5
"""

RANK_FROM_UNLISTED_REFERRERS = f"""
WITH RECURSIVE {shared.rank_steps()}, {shared.DIRECTORY},
carried AS (
    SELECT step, id, if(step = 0, 1, 0.15) / n AS amount
    FROM steps ANTI JOIN directory ON npi_code = id WHERE pagerank IS NOT NULL
    UNION ALL
    SELECT step + 1, user_id, 0.85 * sum(amount / out_weight)
    FROM carried c JOIN nodes ON nodes.id IS NOT DISTINCT FROM c.id
    JOIN links ON follower_id IS NOT DISTINCT FROM c.id
    WHERE step < 5 AND user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, pagerank, coalesce(sum(amount), 0) / pagerank AS untrusted_share
FROM ranks LEFT JOIN carried ON id = user_id AND step = steps_run GROUP BY user_id, pagerank
"""

SAVED_RANK_INFLOW = """
WITH shares AS (
    SELECT unnest(following_ids) AS target, pagerank / list_count(following_ids) AS share
    FROM saved_ranks),
received AS (SELECT target, count(*) AS n, sum(share) AS inflow FROM shares GROUP BY ALL)
SELECT coalesce(s.user_id, target) AS user_id, s.user_id IS NOT NULL AS has_state, pagerank,
       coalesce(n, 0) AS n_shares, inflow
FROM saved_ranks s FULL JOIN received ON s.user_id = target
WHERE coalesce(s.user_id, target) IS NOT NULL
"""

REPORT_LOSSES = f"""
WITH {_STORED_RANKS_CTE}, {shared.DIRECTORY}
SELECT user_id, pagerank,
       if(EXISTS (FROM directory WHERE npi_code = user_id), 'no_taxonomy_match', 'no_directory_row')
           AS reason,
       in_top
FROM stored
WHERE NOT EXISTS (FROM directory JOIN taxonomy USING (taxonomy_code) WHERE npi_code = user_id)
"""
