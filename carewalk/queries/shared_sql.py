"""SQL expressions and CTEs shared by the DuckDB queries."""


def strip_quotes(expr: str) -> str:
    """Return SQL that removes all double quotes from `expr`."""
    return f"""replace({expr}, '"', '')"""


def round_to_ten_digits(expr: str) -> str:
    """Return SQL that rounds `expr` to ten significant digits."""
    return f"printf('%.9e', {expr})::DOUBLE"


def to_utc(expr: str) -> str:
    """Return SQL that converts `expr` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def line_field(index: int, delimiter: str = "','") -> str:
    """Return SQL that extracts a field of `line` by 1-based index, or null if empty or missing."""
    return f"nullif(string_split(line, {delimiter})[{index}], '')"


DIRECTORY = f"""
directory AS (
    SELECT {strip_quotes("npi_code")} AS npi_code, {strip_quotes("f5")} AS org_name,
           {strip_quotes("f6")} AS last_name, {strip_quotes("f7")} AS first_name,
           {strip_quotes("f8")} AS middle_name, {strip_quotes("f31")} AS doc_city,
           {strip_quotes("f32")} AS doc_state, {strip_quotes("f48")} AS taxonomy_code
    FROM providers)"""

STATES = f"""{DIRECTORY},
states AS (
    SELECT npi_code AS id, min(doc_state) AS doc_state FROM directory
    WHERE regexp_full_match(doc_state, '[A-Z][A-Z]') GROUP BY ALL)"""

SPECIALTIES = f"""{DIRECTORY},
specialties AS (
    SELECT npi_code AS id, min(provider_type) AS provider_type,
           min(classification) AS classification,
           min([provider_type, classification])
               FILTER (provider_type IS NOT NULL AND classification IS NOT NULL) AS pair
    FROM directory JOIN taxonomy USING (taxonomy_code) GROUP BY ALL)"""

DIRECTORY_LINES = f"""
directory_lines AS (
    SELECT line_id, {to_utc("issued_at")} AS issued_at, len(string_split(line, ',')) AS n_fields,
           coalesce({strip_quotes(line_field(2))}, '') = '' AS is_closed,
           {strip_quotes(line_field(1))} AS npi_code, {strip_quotes(line_field(5))} AS org_name,
           {strip_quotes(line_field(6))} AS last_name, {strip_quotes(line_field(7))} AS first_name,
           {strip_quotes(line_field(8))} AS middle_name, {strip_quotes(line_field(31))} AS doc_city,
           {strip_quotes(line_field(32))} AS doc_state, {strip_quotes(line_field(48))} AS taxonomy_code
    FROM provider_lines),
whole_records AS (
    SELECT * FROM directory_lines
    WHERE n_fields >= 49 AND regexp_full_match(npi_code, '[0-9]{{10}}'))"""

REFERRAL_LINES = f"""
parsed_lines AS (
    SELECT line_id, {to_utc("referred_at")} AS referred_at, {to_utc("received_at")} AS received_at,
           {line_field(1)} AS user_id, {line_field(2)} AS follower_id,
           CASE WHEN regexp_full_match({line_field(3)}, '[+-]?[0-9]+')
                THEN try_cast({line_field(3)} AS INTEGER) END AS qty_referred
    FROM referral_lines),
lines AS (SELECT DISTINCT * FROM parsed_lines),
complete_lines AS (SELECT * FROM lines WHERE user_id IS NOT NULL AND follower_id IS NOT NULL)"""

COMPLETE = """
complete AS (SELECT * FROM referrals WHERE user_id IS NOT NULL AND follower_id IS NOT NULL),
ends AS (SELECT user_id AS id FROM complete UNION SELECT follower_id FROM complete)"""


def popular(top_n: int) -> str:
    """Build the `popular` CTE: the `top_n` most-referred providers with their positions."""
    return f"""
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS place, user_id,
           count(*) AS num_followers
    FROM referrals WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY place <= {top_n})"""


def rank_steps(
    edge_table: str = "referrals",
    run: str = "0",
    weight: str = "1",
    damping: str = "0.85",
    start: str = "1 / n",
    threshold: str = "0.00004",
    max_steps: int = 5,
) -> str:
    """Build the PageRank CTEs: `steps` holds every iteration of each `run`, `ranks` the last."""
    return f"""
links AS (
    SELECT {run} AS run, follower_id, user_id, if(user_id IS NULL, NULL, {weight})::DOUBLE AS weight
    FROM {edge_table}),
nodes AS (
    SELECT run, follower_id AS id, sum(weight) AS out_weight,
           nullif(count(follower_id) OVER (PARTITION BY run), 0) AS n, ({damping})::DOUBLE AS d
    FROM links GROUP BY run, follower_id),
steps AS (
    SELECT *, 0 AS step, {start} AS pagerank, NULL::DOUBLE AS previous, NULL::DOUBLE AS max_diff
    FROM nodes
    UNION ALL
    SELECT *, max(abs(pagerank - previous)) OVER (PARTITION BY run)
    FROM (
        SELECT s.run, s.id, s.out_weight, s.n, s.d, s.step + 1,
               (1 - s.d) / s.n + s.d * received.inflow AS pagerank, s.pagerank AS previous
        FROM steps s LEFT JOIN (
            SELECT l.run, l.user_id, sum(f.pagerank * l.weight / f.out_weight) AS inflow
            FROM links l JOIN steps f ON f.run = l.run AND f.id IS NOT DISTINCT FROM l.follower_id
            GROUP BY ALL) received ON received.run = s.run AND received.user_id = s.id
        WHERE s.step < {max_steps} AND (s.max_diff < {threshold}) IS NOT TRUE)),
ranks AS (
    SELECT run, id AS user_id, pagerank, step AS steps_run FROM steps
    QUALIFY step = max(step) OVER (PARTITION BY run))"""
