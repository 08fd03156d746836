"""DuckDB SQL equivalents of the `traffic` queries."""

from carewalk.queries import shared_sql as shared

GRAPH_PROFILE = """
SELECT count(*) AS n_rows, count(*) - count(user_id) AS n_null_user,
       count(*) - count(follower_id) AS n_null_follower,
       count(*) FILTER (user_id = follower_id) AS n_self,
       count(DISTINCT (user_id, follower_id)) FILTER (user_id || follower_id IS NOT NULL)
           AS n_pairs,
       count(DISTINCT follower_id) AS n_followers, count(DISTINCT user_id) AS n_users,
       (SELECT count(DISTINCT a.user_id)
        FROM referrals a ANTI JOIN referrals b ON a.user_id = b.follower_id) AS n_dead_ends,
       (SELECT count(DISTINCT a.follower_id)
        FROM referrals a ANTI JOIN referrals b ON a.follower_id = b.user_id) AS n_unreferred
FROM referrals
"""

PROVIDER_DEGREES = """
WITH received AS (
    SELECT user_id AS provider_id, count(*) AS n_in, sum(qty_referred)::BIGINT AS qty_in
    FROM referrals GROUP BY ALL),
sent AS (
    SELECT follower_id AS provider_id, count(user_id) AS n_out,
           (sum(qty_referred) FILTER (user_id IS NOT NULL))::BIGINT AS qty_out
    FROM referrals GROUP BY ALL)
SELECT provider_id, coalesce(n_in, 0) AS in_degree, coalesce(n_out, 0) AS out_degree, qty_in,
       qty_out
FROM received FULL JOIN sent USING (provider_id) WHERE provider_id IS NOT NULL
"""

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({PROVIDER_DEGREES}),
sides AS (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees)
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS n_providers,
       cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM sides
"""

STATE_REFERRAL_FLOWS = f"""
WITH {shared.STATES}, {shared.COMPLETE}
SELECT a.doc_state AS from_state, b.doc_state AS to_state, count(*) AS n_rows,
       count(DISTINCT (user_id, follower_id)) AS n_pairs, sum(qty_referred)::BIGINT AS qty_total,
       count(*) / sum(count(*)) OVER (PARTITION BY a.doc_state) AS share
FROM complete LEFT JOIN states a ON a.id = follower_id LEFT JOIN states b ON b.id = user_id
GROUP BY a.doc_state, b.doc_state
"""

SPECIALTY_REFERRAL_FLOWS = f"""
WITH {shared.SPECIALTIES},
routes AS (
    SELECT a.classification AS from_class, b.classification AS to_class, count(*) AS n_rows,
           count(DISTINCT follower_id) AS n_followers
    FROM referrals JOIN specialties a ON a.id = follower_id JOIN specialties b ON b.id = user_id
    WHERE a.classification IS NOT NULL AND b.classification IS NOT NULL GROUP BY ALL)
SELECT *, n_rows * sum(n_rows) OVER ()
          / (sum(n_rows) OVER (PARTITION BY from_class) * sum(n_rows) OVER (PARTITION BY to_class))
          AS lift
FROM routes
"""

REFERRAL_CONCENTRATION = """
WITH volumes AS (
    SELECT follower_id, user_id, sum(qty_referred) AS volume,
           volume / sum(sum(qty_referred)) OVER (PARTITION BY follower_id) AS share
    FROM referrals WHERE user_id <> follower_id AND qty_referred > 0 GROUP BY follower_id, user_id)
SELECT follower_id, count(*) AS n_targets, sum(volume)::BIGINT AS qty_total,
       first(user_id ORDER BY volume DESC, user_id) AS top_user_id, max(share) AS top_share,
       sum(share * share) AS concentration
FROM volumes GROUP BY follower_id
"""

SOLE_DESTINATIONS = f"""
WITH {shared.SPECIALTIES},
choices AS (
    SELECT user_id, classification, count(*) OVER (PARTITION BY follower_id, classification) AS n
    FROM referrals JOIN specialties ON id = user_id
    WHERE user_id <> follower_id AND classification IS NOT NULL
    GROUP BY user_id, follower_id, classification)
SELECT user_id, classification, count(*) AS n_referrers, count(*) FILTER (n = 1) AS n_dependent
FROM choices GROUP BY ALL
"""

RECIPROCAL_REFERRALS = """
WITH pairs AS (
    SELECT follower_id, user_id, count(*) AS n, sum(qty_referred)::BIGINT AS qty
    FROM referrals GROUP BY ALL)
SELECT ab.follower_id AS id_a, ab.user_id AS id_b, ab.n AS rows_ab, ba.n AS rows_ba,
       ab.qty AS qty_ab, ba.qty AS qty_ba
FROM pairs ab JOIN pairs ba ON ab.follower_id = ba.user_id AND ab.user_id = ba.follower_id
WHERE ab.follower_id < ab.user_id
"""

SAVED_EDGES_DIFF = f"""
WITH {shared.COMPLETE},
listed AS (SELECT s.user_id AS follower_id, unnest(following_ids) AS user_id FROM saved_ranks s),
earlier AS (
    SELECT follower_id, user_id, count(*) AS n FROM listed
    WHERE follower_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
later AS (SELECT follower_id, user_id, count(*) AS n FROM complete GROUP BY ALL)
SELECT follower_id, user_id, coalesce(earlier.n, 0) AS n_old, coalesce(later.n, 0) AS n_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'dropped' ELSE 'reweighted' END
           AS change_kind
FROM earlier FULL JOIN later USING (follower_id, user_id) WHERE n_old <> n_new
"""

REFERRAL_RETENTION = f"""
WITH {shared.REFERRAL_LINES},
activity AS (
    SELECT DISTINCT user_id, follower_id, date_trunc('month', referred_at)::DATE AS month_start
    FROM lines WHERE user_id <> follower_id AND referred_at IS NOT NULL),
placed AS (
    SELECT min(month_start) OVER (PARTITION BY user_id, follower_id) AS first_month,
           EXISTS (FROM referrals r WHERE r.user_id = a.user_id AND r.follower_id = a.follower_id)
               AS is_established,
           month_start
    FROM activity a),
counts AS (SELECT *, count(*) AS n FROM placed GROUP BY ALL),
calendar AS (
    SELECT first_month, is_established, n AS n_cohort,
           unnest(generate_series(first_month, (SELECT max(month_start) FROM counts),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts WHERE counts.month_start = first_month)
SELECT first_month, is_established, month_start, n_cohort, coalesce(n, 0) AS n_active,
       n_active / n_cohort AS retention
FROM calendar LEFT JOIN counts USING (first_month, is_established, month_start)
"""
