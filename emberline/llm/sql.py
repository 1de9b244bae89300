"""DuckDB equivalents of the corpus queries that can be fully expressed in plain SQL."""

BOILERPLATE_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), numbered AS (
    SELECT row_id, doc_id, md5(text) AS content, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM split
), keyed AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), common AS (
    SELECT key FROM (SELECT DISTINCT key, doc_id, content FROM keyed WHERE key <> '') GROUP BY key HAVING count(*) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.key = common.key
GROUP BY row_id, doc_id
"""
