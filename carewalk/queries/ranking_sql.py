"""DuckDB SQL equivalents of the `ranking` queries."""

from carewalk.queries import shared_sql as shared
from carewalk.queries.loading_sql import LOAD_PROVIDER_LINES_QUOTED


def _report_sql(
    ranks: str, directory: str, taxonomy: str, order_by: str, top_n: int
) -> str:
    return f"""
SELECT npi_code, org_name,
       upper(first_name) || ' ' || upper(middle_name) || ' ' || upper(last_name) AS username,
       doc_city, doc_state, pagerank, taxonomy_code
FROM {ranks} JOIN {directory} ON user_id = npi_code JOIN {taxonomy} USING (taxonomy_code)
ORDER BY {order_by} DESC NULLS LAST, npi_code, org_name NULLS FIRST, username NULLS FIRST,
         doc_city NULLS FIRST, doc_state NULLS FIRST, taxonomy_code
LIMIT {top_n}"""


RANK_REPORT = f"""
WITH RECURSIVE {shared.rank_steps()}, {shared.DIRECTORY}
{_report_sql("ranks", "directory", "taxonomy", shared.round_to_ten_digits("pagerank"), 750)}
"""

_RANKED_LINES = f"""{shared.REFERRAL_LINES}, {shared.rank_steps("parsed_lines")},
codes AS (SELECT {shared.line_field(1, "chr(9)")} AS taxonomy_code FROM taxonomy_lines)"""

RANK_REPORT_FROM_TEXT = f"""
WITH RECURSIVE {_RANKED_LINES}, {shared.DIRECTORY_LINES}
{_report_sql("ranks", "directory_lines", "codes", shared.round_to_ten_digits("pagerank"), 1000)}
"""

RANK_REPORT_FROM_QUOTED_TEXT = f"""
WITH RECURSIVE {_RANKED_LINES},
entries AS (
    SELECT {shared.strip_quotes("COLUMNS(* EXCLUDE (line_id, well_formed))")}
    FROM ({LOAD_PROVIDER_LINES_QUOTED}))
{_report_sql("ranks", "entries", "codes", shared.round_to_ten_digits("pagerank"), 1000)}
"""

RANK_PREPROCESS = """
SELECT follower_id AS user_id, 1 / count(follower_id) OVER () AS pagerank,
       coalesce(list(r.user_id ORDER BY r.user_id) FILTER (r.user_id IS NOT NULL), [])
           AS following_ids
FROM referrals r GROUP BY follower_id
"""

RANK_STEP = """
WITH shares AS (
    SELECT unnest(following_ids) AS user_id, pagerank / list_count(following_ids) AS share
    FROM saved_ranks),
received AS (SELECT user_id, sum(share) AS inflow FROM shares GROUP BY ALL)
SELECT user_id, 0.15 / count(user_id) OVER () + 0.85 * inflow AS pagerank, following_ids,
       s.pagerank AS previous_pagerank
FROM saved_ranks s LEFT JOIN received USING (user_id)
"""

RANK_ITERATE = (
    f"WITH RECURSIVE {shared.rank_steps()} SELECT user_id, pagerank FROM ranks"
)

RANK_CONVERGENCE_TRACE = f"""
WITH RECURSIVE {shared.rank_steps()}
SELECT DISTINCT step, max_diff,
       CASE WHEN max_diff < 0.00004 THEN 'converged' WHEN step = 5 THEN 'limit' ELSE 'continue' END
           AS status
FROM steps WHERE step > 0
"""

RANK_RESTART = f"""
WITH RECURSIVE {shared.rank_steps()} SELECT step, id AS user_id, pagerank FROM steps
"""

RANK_HANDOVER = f"""
WITH RECURSIVE {shared.rank_steps(threshold="0", max_steps=6)}
SELECT id AS user_id, pagerank, previous AS previous_pagerank, step AS steps_run FROM steps
WHERE step = (SELECT min(step) + 1 FROM steps WHERE max_diff < 0.00004 OR step = 5)
"""

RANK_POSTPROCESS = f"""
WITH {shared.DIRECTORY} {_report_sql("saved_ranks", "directory", "taxonomy", "pagerank", 750)}
"""

RANK_MASS_AUDIT = f"""
WITH RECURSIVE {shared.rank_steps()},
exits AS (
    SELECT follower_id, sum(weight) AS exit_weight
    FROM links ANTI JOIN nodes ON user_id = id GROUP BY ALL)
SELECT step, coalesce(sum(previous), 0) AS total_before,
       coalesce(sum(previous) FILTER (out_weight IS NULL), 0) AS unsent,
       coalesce(sum(previous * exit_weight / out_weight), 0) AS leaked,
       count(pagerank) AS n_ranked, coalesce(sum(pagerank), 0) AS total_after
FROM steps LEFT JOIN exits ON id IS NOT DISTINCT FROM follower_id
WHERE step > 0 GROUP BY step
"""

RANK_TOP_STABILITY = f"""
WITH RECURSIVE {shared.rank_steps()},
lists AS (
    SELECT step, id,
           row_number() OVER (PARTITION BY step ORDER BY {shared.round_to_ten_digits("pagerank")} DESC, id)
               AS place
    FROM steps WHERE step > 0 AND pagerank IS NOT NULL QUALIFY place <= 750)
SELECT later.step, count(*) AS n_listed, count(*) - count(earlier.id) AS n_entered,
       count(*) FILTER (earlier.place <> later.place) AS n_moved
FROM lists later LEFT JOIN lists earlier ON earlier.id = later.id AND earlier.step = later.step - 1
GROUP BY ALL
"""
