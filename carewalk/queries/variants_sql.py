"""DuckDB SQL equivalents of the queries in `variants`."""

from carewalk.queries import shared_sql as shared

PAGERANK_SCALED_THRESHOLD = f"""
WITH RECURSIVE {shared.rank_steps(threshold="0.00004 / n", max_steps=100)}
SELECT user_id, pagerank, steps_run FROM ranks
"""

PAGERANK_WEIGHTED = f"""
WITH RECURSIVE {shared.rank_steps(weight="if(qty_referred > 0, qty_referred, NULL)")}
SELECT user_id, pagerank FROM ranks
"""

PAGERANK_REVERSED = f"""
WITH RECURSIVE turned AS (SELECT follower_id AS user_id, user_id AS follower_id FROM referrals),
{shared.rank_steps("turned")}
SELECT user_id AS provider_id, pagerank FROM ranks
"""

PAGERANK_PERSONALIZED = f"""
WITH RECURSIVE {shared.COMPLETE}, {shared.SPECIALTIES},
links AS (SELECT *, 1 / count(*) OVER (PARTITION BY follower_id) AS share FROM complete),
homes AS (
    SELECT provider_type, id, 1 / count(*) OVER (PARTITION BY provider_type) AS home
    FROM ends JOIN specialties USING (id) WHERE provider_type IS NOT NULL),
steps AS (
    SELECT 0 AS step, provider_type, id, home AS score FROM homes
    UNION ALL
    SELECT step + 1, provider_type, id, sum(part)
    FROM (
        SELECT step, provider_type, user_id AS id, 0.85 * score * share AS part
        FROM steps JOIN links ON steps.id = follower_id
        UNION ALL
        SELECT step, provider_type, id, 0.15 * home FROM steps JOIN homes USING (provider_type, id))
    WHERE step < 5 GROUP BY ALL)
SELECT provider_type, id AS user_id,
       row_number() OVER (
           PARTITION BY provider_type ORDER BY {shared.round_to_ten_digits("score")} DESC, id)::INT AS place,
       score
FROM steps WHERE step = 5 QUALIFY place <= 100
"""

PAGERANK_DAMPING_SWEEP = f"""
WITH RECURSIVE runs AS (SELECT *, unnest([0, 50, 85, 100]) AS percent FROM referrals),
{shared.rank_steps("runs", run="percent", damping="run / 100")}
SELECT run AS damping_pct, user_id, pagerank, steps_run FROM ranks
"""

_WARM_START = """coalesce(
    (SELECT pagerank FROM saved_ranks WHERE user_id = id) / (SELECT sum(pagerank) FROM saved_ranks),
    1 / n)"""

PAGERANK_WARM_START = f"""
WITH RECURSIVE {shared.rank_steps(start=_WARM_START)}
SELECT user_id, steps.pagerank AS start_rank, ranks.pagerank
FROM ranks JOIN steps ON step = 0 AND id IS NOT DISTINCT FROM user_id
"""

PAGERANK_PER_STATE = f"""
WITH RECURSIVE {shared.STATES},
internal AS (
    SELECT a.doc_state, user_id, follower_id
    FROM referrals JOIN states a ON a.id = user_id JOIN states b ON b.id = follower_id
    WHERE a.doc_state = b.doc_state),
{shared.rank_steps("internal", run="doc_state")}
SELECT run AS doc_state, user_id, pagerank FROM ranks
"""

PAGERANK_PER_QUARTER = f"""
WITH RECURSIVE {shared.REFERRAL_LINES},
dated AS (SELECT * FROM complete_lines WHERE referred_at IS NOT NULL),
{shared.rank_steps("dated", run="date_trunc('quarter', referred_at)::DATE")}
SELECT run AS quarter_start, user_id, pagerank FROM ranks
"""

_HUB_STEPS = ",".join(
    f"""
authorities_{step} AS (
    SELECT user_id AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM complete JOIN hubs_{step - 1} h ON h.id = follower_id GROUP BY user_id),
hubs_{step} AS (
    SELECT follower_id AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM complete JOIN authorities_{step} a ON a.id = user_id GROUP BY follower_id)"""
    for step in range(1, 6)
)

HUBS_AND_AUTHORITIES = f"""
WITH {shared.COMPLETE}, hubs_0 AS (SELECT id, 1::DOUBLE AS hub FROM ends), {_HUB_STEPS}
SELECT id AS provider_id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM ends LEFT JOIN hubs_5 USING (id) LEFT JOIN authorities_5 USING (id)
"""
