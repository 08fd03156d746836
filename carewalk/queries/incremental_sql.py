"""DuckDB equivalents of the `incremental` queries, computed as a single batch over all lines."""

from carewalk.queries import shared_sql as shared

MERGE_PROVIDER_UPDATES = f"""
WITH {shared.DIRECTORY}, {shared.DIRECTORY_LINES},
winners AS (
    SELECT DISTINCT ON (npi_code) * FROM whole_records ORDER BY issued_at DESC, line_id DESC),
untouched AS (
    SELECT DISTINCT ON (npi_code) * FROM directory ANTI JOIN winners USING (npi_code)
    WHERE regexp_full_match(npi_code, '[0-9]{{10}}')
    ORDER BY taxonomy_code DESC NULLS LAST, doc_state DESC NULLS LAST, org_name DESC NULLS LAST,
             last_name DESC NULLS LAST)
SELECT npi_code, org_name, last_name, doc_state, taxonomy_code, line_id
FROM winners WHERE NOT is_closed
UNION ALL
SELECT npi_code, org_name, last_name, doc_state, taxonomy_code, NULL FROM untouched
"""

MERGE_REFERRAL_DELIVERIES = f"""
WITH {shared.COMPLETE}, {shared.REFERRAL_LINES}
SELECT user_id, follower_id, count(*) AS n_rows, sum(qty_referred)::BIGINT AS qty_total,
       max(received_at) AS last_received_at,
       CASE count(line_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
           AS change_kind
FROM (FROM complete UNION ALL BY NAME FROM complete_lines) GROUP BY user_id, follower_id
"""

STREAM_REFERRAL_INGEST = f"""
WITH {shared.REFERRAL_LINES}
SELECT line_id, referred_at, user_id, follower_id, qty_referred FROM complete_lines
"""

STREAM_MOST_REFERRED = f"""
WITH {shared.REFERRAL_LINES}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
       count(*) AS num_followers
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY place <= 750
"""

STREAM_WEEKLY_VOLUME = f"""
WITH {shared.REFERRAL_LINES},
timed AS (
    SELECT *, received_at > referred_at + INTERVAL 168 HOUR AS late
    FROM complete_lines WHERE referred_at IS NOT NULL)
SELECT date_trunc('week', referred_at)::DATE AS week_start, user_id,
       count(*) FILTER (NOT late) AS n_on_time,
       count(DISTINCT follower_id) FILTER (NOT late) AS n_followers,
       count(*) FILTER (late) AS n_late
FROM timed GROUP BY ALL
"""

STREAM_STATE_FLOWS = f"""
WITH {shared.REFERRAL_LINES}, {shared.STATES}
SELECT date_trunc('month', referred_at)::DATE AS month_start, a.doc_state AS from_state,
       b.doc_state AS to_state, count(*) AS n_referrals
FROM complete_lines LEFT JOIN states a ON a.id = follower_id LEFT JOIN states b ON b.id = user_id
WHERE referred_at IS NOT NULL GROUP BY ALL
"""

STREAM_NEW_PAIRS = f"""
WITH {shared.REFERRAL_LINES}
SELECT follower_id, user_id, first(line_id ORDER BY received_at, line_id) AS first_line_id,
       min(received_at) AS first_received_at
FROM lines ANTI JOIN referrals USING (follower_id, user_id)
WHERE user_id <> follower_id GROUP BY ALL
"""

STREAM_DIRECTORY_HISTORY = f"""
WITH {shared.DIRECTORY_LINES},
versions AS (SELECT DISTINCT ON (npi_code, issued_at) * FROM whole_records ORDER BY line_id DESC)
SELECT npi_code, issued_at AS valid_from,
       lead(issued_at) OVER (PARTITION BY npi_code ORDER BY issued_at) AS valid_to,
       doc_state, taxonomy_code, is_closed
FROM versions
"""

STREAM_RANK_REFRESH = f"""
WITH RECURSIVE {shared.REFERRAL_LINES},
everything AS (FROM referrals UNION ALL BY NAME FROM lines),
{shared.rank_steps("everything")}
SELECT user_id, pagerank FROM ranks
"""
