"""DuckDB SQL equivalents of the `loading` queries."""

from carewalk.queries import shared_sql as shared

LOAD_REFERRAL_LINES = f"""
WITH {shared.REFERRAL_LINES} SELECT line_id, user_id, follower_id, qty_referred FROM parsed_lines
"""

LOAD_PROVIDER_LINES = f"""
WITH {shared.DIRECTORY_LINES}
SELECT line_id, npi_code, first_name, middle_name, last_name, org_name, doc_city, doc_state,
       taxonomy_code
FROM directory_lines
"""

LOAD_PROVIDER_LINES_QUOTED = """
WITH cut AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM provider_lines),
judged AS (
    SELECT line_id, len(raw) >= 49 AND array_to_string(raw, ',') = line AS well_formed,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN raw] AS fields
    FROM cut)
SELECT line_id, well_formed, f[1] AS npi_code, f[7] AS first_name, f[8] AS middle_name,
       f[6] AS last_name, f[5] AS org_name, f[31] AS doc_city, f[32] AS doc_state,
       f[48] AS taxonomy_code
FROM (SELECT *, if(well_formed, fields, NULL) AS f FROM judged)
"""

VALIDATE_REFERRAL_LINES = f"""
WITH {shared.DIRECTORY},
known AS (SELECT npi_code FROM directory WHERE npi_code IS NOT NULL),
cut AS (
    SELECT line_id, line, string_split(line, ',') AS f, count(*) AS copies
    FROM referral_lines GROUP BY line_id, line)
SELECT line_id,
       CASE WHEN line = '' THEN 'blank'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN NOT regexp_matches(line, '^[0-9]{{10}},[0-9]{{10}},') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[0-9]+')
                 OR coalesce(try_cast(f[3] AS INTEGER), 0) = 0 THEN 'bad_qty'
            WHEN f[1] NOT IN (FROM known) OR f[2] NOT IN (FROM known) THEN 'unknown_provider'
            ELSE 'ok' END AS verdict,
       copies
FROM cut
"""

REFERRALS_TO_CLOSED_PROVIDERS = f"""
WITH {shared.REFERRAL_LINES}, {shared.DIRECTORY_LINES},
versions AS (SELECT DISTINCT ON (npi_code, issued_at) * FROM whole_records ORDER BY line_id DESC)
SELECT user_id, issued_at AS closed_at, count(*) AS n_referrals,
       count(DISTINCT follower_id) AS n_followers, max(referred_at) AS last_referred_at
FROM lines ASOF JOIN versions ON user_id = npi_code AND referred_at >= issued_at
WHERE is_closed GROUP BY ALL
"""

AUDIT_PROVIDER_DIRECTORY = f"""
WITH entries AS (
    SELECT {shared.strip_quotes("npi_code")} AS id, list_value(*COLUMNS(*)) AS fields,
           f6 || f7 || f8 IS NULL AS nameless, {shared.strip_quotes("f48")} AS code
    FROM providers)
SELECT id AS npi_code, count(*) AS n_rows,
       count(*) FILTER (list_contains([len(string_split(f, '"')) % 2 FOR f IN fields], 0)) AS n_cut,
       count(*) FILTER (nameless) AS n_nameless,
       count(*) FILTER (taxonomy_code IS NULL) AS n_unknown_code
FROM entries LEFT JOIN (SELECT DISTINCT taxonomy_code FROM taxonomy) ON code = taxonomy_code
GROUP BY id HAVING n_rows > 1 OR n_cut + n_nameless + n_unknown_code > 0
"""

PROVIDER_DISPLAY_NAMES = f"""
WITH {shared.DIRECTORY}
SELECT npi_code, taxonomy_code,
       upper(first_name) || ' ' || upper(middle_name) || ' ' || upper(last_name) AS username,
       org_name, doc_city, doc_state
FROM directory
"""

PROVIDER_NAME_LENGTHS = f"""
WITH {shared.DIRECTORY}
SELECT npi_code, nullif(length(org_name), 0)::INT AS org_length,
       nullif(length(last_name), 0)::INT AS last_length,
       nullif(length(first_name), 0)::INT AS first_length,
       nullif(length(middle_name), 0)::INT AS middle_length
FROM directory
"""

TAXONOMY_RELEASE_IMPACT = f"""
WITH {shared.DIRECTORY},
upcoming AS (
    SELECT {shared.line_field(1, "chr(9)")} AS taxonomy_code, {shared.line_field(2, "chr(9)")},
           {shared.line_field(3, "chr(9)")}, {shared.line_field(4, "chr(9)")}
    FROM taxonomy_lines),
differing AS (
    SELECT taxonomy_code AS code FROM (FROM upcoming EXCEPT FROM taxonomy)
    UNION SELECT taxonomy_code FROM (FROM taxonomy EXCEPT FROM upcoming))
SELECT code AS taxonomy_code,
       CASE WHEN NOT EXISTS (FROM taxonomy t WHERE t.taxonomy_code = code) THEN 'added'
            WHEN NOT EXISTS (FROM upcoming u WHERE u.taxonomy_code = code) THEN 'removed'
            ELSE 'changed' END AS change_kind,
       (SELECT count(DISTINCT npi_code) FROM directory d WHERE d.taxonomy_code = code)
           AS n_providers
FROM differing WHERE code IS NOT NULL
"""
