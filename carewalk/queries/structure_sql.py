"""DuckDB SQL equivalents of the non-iterative `structure` queries."""

from carewalk.queries import shared_sql as shared

REFERRAL_TRIANGLES = """
WITH pairs AS (
    SELECT DISTINCT least(user_id, follower_id) AS a, greatest(user_id, follower_id) AS b
    FROM referrals WHERE user_id <> follower_id),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS provider_id
    FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON z.a = x.a AND z.b = y.b),
closed AS (SELECT provider_id, count(*) AS n FROM corners GROUP BY ALL),
degrees AS (
    SELECT provider_id, count(*) AS n_neighbours
    FROM (SELECT unnest([a, b]) AS provider_id FROM pairs) GROUP BY ALL)
SELECT provider_id, n_neighbours, coalesce(n, 0) AS n_triangles,
       2 * n_triangles / nullif(n_neighbours * (n_neighbours - 1), 0) AS clustering
FROM degrees LEFT JOIN closed USING (provider_id)
"""

EXPORT_PROVIDER_GRAPH = f"""
WITH {shared.COMPLETE}, {shared.DIRECTORY},
details AS (
    SELECT npi_code AS id, coalesce(min(nullif(org_name, '')), min(nullif(last_name, ''))) AS name,
           min(doc_state) FILTER (regexp_full_match(doc_state, '[A-Z][A-Z]')) AS state,
           min(classification) AS class
    FROM directory LEFT JOIN taxonomy USING (taxonomy_code) GROUP BY ALL),
nodes AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS number, name, state, class, pagerank
    FROM ends LEFT JOIN details USING (id) LEFT JOIN saved_ranks ON id = user_id)
SELECT follower_id, user_id, a.number AS from_number, b.number AS to_number, count(*) AS n_rows,
       sum(qty_referred)::BIGINT AS qty_total, a.name AS from_name, b.name AS to_name,
       a.state AS from_state, b.state AS to_state, a.class AS from_class, b.class AS to_class,
       a.pagerank AS from_rank, b.pagerank AS to_rank
FROM complete JOIN nodes a ON a.id = follower_id JOIN nodes b ON b.id = user_id GROUP BY ALL
"""
