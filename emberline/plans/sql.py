"""Shared SQL fragments for the ``sql`` module of each job package.

Those modules define each job's expected output, with default options, as DuckDB queries over the input
tables. The queries favor readability over performance, and the tests compare job results against them.
"""

RUN_DATE = "DATE '2024-06-01'"

MODELS = "4004 4005 4006 4007ES 4008 4010 4010ES 4100 4100ES 4100U AO AV Duct H P PH PHC SO SV VO".split()
IS_LISTED_MODEL = f"model IN {tuple(MODELS)}"

IS_CLOSED = (
    "coalesce(lower(trim(summary_status, ' ')) IN ('resolved', 'dismissed'), false)"
)

CREATED_DATE = """(CASE WHEN regexp_matches(created, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created NOT LIKE '0000%'
    THEN try_cast(substr(created, 1, 10) AS DATE) END)"""


def in_period(column: str) -> str:
    return f"({column} >= DATE '2019-01-01' AND {column} < {RUN_DATE})"


def slice_id_sql(column: str, slice_years: int) -> str:
    return f"CAST((year({column}) - 2019) // {slice_years} AS INTEGER)"


def normalize_text(column: str) -> str:
    return f"lower(trim({column}, ' '))"


def rate(numerator: str, denominator: str) -> str:
    return f"100 * CAST({numerator} AS DOUBLE) / nullif({denominator}, 0)"


def days_between(start: str, end: str) -> str:
    return f"CAST(CAST({end} AS DATE) - CAST({start} AS DATE) AS INTEGER)"


def _type_key_sql(slash_pattern: str) -> str:
    without_spaces = r"replace(regexp_replace(lower(device_type), '^\.$', ''), ' ', '')"
    without_slashes = f"regexp_replace({without_spaces}, '{slash_pattern}', '', 'g')"
    return rf"regexp_replace({without_slashes}, '^firedept\.connection$', 'firedeptconnection')"


RATE_TYPE_KEY = _type_key_sql("/")
MODE_TYPE_KEY = _type_key_sql("^/$")
SINGULAR_TYPE_KEY = """regexp_replace(
    replace(replace(rtrim(type, 's'), 'batterie', 'battery'), 'waterflowswitche', 'waterflowswitch'),
    '^tamperswitche$', 'tamperswitch')"""

FAILURES_CTE = (
    f"failures AS (SELECT * REPLACE ({RATE_TYPE_KEY} AS device_type) FROM deficiencies)"
)

INSPECTED_DEVICES_CTE = f"""sightings AS (
    SELECT d.*, {SINGULAR_TYPE_KEY} AS device_type, i.tenant_id, i.building_id, i.end_date
    FROM devices d JOIN inspections i ON i.id = d.inspection_id)"""

RAISED_CTE = """raised AS (
    SELECT id, building_id, min(last_updated_at) AS raised_at FROM deficiencies
    WHERE building_id IS NOT NULL AND last_updated_at IS NOT NULL GROUP BY ALL)"""

GRAPH_CTE = """vertices AS (SELECT * FROM v_devices UNION ALL BY NAME SELECT * FROM v_buildings),
edges AS (SELECT DISTINCT _from, _to FROM owns),
buildings_above AS (
    SELECT up._id, up.depth, v._id AS building_vertex, v._key AS building_id, v.name AS building_name
    FROM (SELECT _to AS _id, _from AS owner, 1 AS depth FROM edges
          UNION SELECT e._to, above._from, 2 FROM edges e JOIN edges above ON above._to = e._from) up
    JOIN vertices v ON v._id = up.owner AND v.type = 'buildings'),
placements AS (
    SELECT * FROM buildings_above QUALIFY row_number() OVER (PARTITION BY _id ORDER BY depth, building_vertex) = 1)"""

PHRASES_CTE = r"""numbered_notes AS MATERIALIZED (
    SELECT note, row_number() OVER () AS note_id, regexp_extract_all(note, '[\p{L}\p{Nd}]+|[^ \t\r\n]') AS tokens
    FROM (SELECT DISTINCT note FROM deficiency_stages WHERE note IS NOT NULL)),
tagged_notes AS (
    SELECT note_id, list(lower(token) ORDER BY place) AS words, string_agg(coalesce(tag, CASE
        WHEN regexp_matches(token, '^\p{Lu}') THEN 'P' WHEN regexp_matches(token, '^\p{L}') THEN 'N' ELSE 'O'
        END), '' ORDER BY place) AS tags
    FROM (SELECT note_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM numbered_notes)
    LEFT JOIN lexicon ON word = lower(token) GROUP BY note_id),
tag_runs AS (
    SELECT *, CAST(sum(length(run)) OVER (PARTITION BY note_id ORDER BY place) AS BIGINT) AS run_end
    FROM (SELECT note_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
          FROM (SELECT note_id, regexp_extract_all(tags, 'P+|J+N+|NN+|.') AS runs FROM tagged_notes))),
note_phrases AS (
    SELECT note, phrases FROM numbered_notes LEFT JOIN (
        SELECT note_id, list(array_to_string(words[run_end - length(run) + 1 : run_end], ' ') ORDER BY place) AS phrases
        FROM tag_runs JOIN tagged_notes USING (note_id) WHERE run = 'P' OR length(run) > 1 GROUP BY note_id
    ) USING (note_id))"""
