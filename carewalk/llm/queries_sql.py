"""DuckDB equivalents of the queries that can be fully expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY n_points DESC, doc_id NULLS LAST)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(13, len(words)) AS size,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0
), text_words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS first_word FROM texts
), lookaheads AS (
    SELECT row_id, first_word,
           list(word) OVER (PARTITION BY row_id ORDER BY first_word
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM text_words
), passages AS (
    SELECT row_id, first_word, size, array_to_string(words[:size], ' ') AS passage
    FROM lookaheads JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hit_words AS (
    SELECT row_id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM passages JOIN windows USING (size, passage)
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
"""
