"""DuckDB reference queries for the data quality audits."""

from emberline.plans.sql import (
    CREATED_DATE,
    FAILURES_CTE,
    MODE_TYPE_KEY,
    RATE_TYPE_KEY,
    INSPECTED_DEVICES_CTE,
    SINGULAR_TYPE_KEY,
    normalize_text,
    in_period,
    rate,
    slice_id_sql,
)


def _foreign_key_audit_sql(foreign_key: str, target_query: str) -> str:
    table, column = foreign_key.split(".")
    is_orphan = f"{column} IS NOT NULL AND {column} NOT IN ({target_query})"
    return f"""
SELECT '{foreign_key}' AS link, count(*) AS row_count, count(*) - count({column}) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT {column}) FILTER (is_orphan) AS orphan_values
FROM (SELECT {column}, {is_orphan} AS is_orphan FROM {table})"""


def _column_profile_sql(table: str, column: str) -> str:
    top_value_sql = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count,
       count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_count, count(DISTINCT {column}) AS distinct_count,
       CAST(max(length({column})) AS INTEGER) AS max_length, (SELECT {column} {top_value_sql}) AS top_value,
       (SELECT count(*) {top_value_sql}) AS top_count
FROM {table}"""


_VERTEX_IDS = "SELECT _id FROM v_devices UNION SELECT _id FROM v_buildings"

ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("inspections.tenant_id", "SELECT id FROM customers"),
        _foreign_key_audit_sql("deficiencies.tenant_id", "SELECT id FROM customers"),
        _foreign_key_audit_sql("inspections.building_id", "SELECT id FROM buildings"),
        _foreign_key_audit_sql("deficiencies.building_id", "SELECT id FROM buildings"),
        _foreign_key_audit_sql("devices.inspection_id", "SELECT id FROM inspections"),
        _foreign_key_audit_sql(
            "deficiency_stages.deficiency_id", "SELECT id FROM deficiencies"
        ),
        _foreign_key_audit_sql("v_devices.tenant_key", "SELECT _key FROM tenants"),
        _foreign_key_audit_sql("owns._from", _VERTEX_IDS),
        _foreign_key_audit_sql("owns._to", _VERTEX_IDS),
    ]
)

DEFICIENCY_EXCLUSIONS = f"""
SELECT tenant_id, outcome, count(*) AS row_count, count(DISTINCT id) AS deficiency_count FROM (
    SELECT f.id, tenant_id, CASE
        WHEN c.id IS NULL THEN 'no_customer'
        WHEN NOT EXISTS (FROM customer_filter WHERE customer_name = c.name) THEN 'not_listed'
        WHEN b.id IS NULL THEN 'no_building'
        WHEN last_updated_at IS NULL THEN 'undated'
        WHEN NOT {in_period("last_updated_at")} THEN 'out_of_range'
        WHEN b.name IS NULL OR device_type IS NULL OR device_description IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM deficiency_stages WHERE deficiency_id = f.id) THEN 'no_stage'
        WHEN NOT EXISTS (FROM deficiency_stages
            WHERE deficiency_id = f.id AND failure_types IS NOT NULL AND note IS NOT NULL)
            THEN 'incomplete_stages'
        ELSE 'reported' END AS outcome
    FROM deficiencies f LEFT JOIN customers c ON c.id = tenant_id LEFT JOIN buildings b ON b.id = building_id
) GROUP BY ALL"""

CUSTOMER_FILTER_CHECK = f"""
WITH entries AS (
    SELECT customer_name, count(*) AS times_listed, strip_accents({normalize_text("customer_name")}) AS loose_entry
    FROM customer_filter WHERE customer_name IS NOT NULL GROUP BY customer_name),
faults AS (
    SELECT name, strip_accents({normalize_text("name")}) AS loose FROM deficiencies JOIN customers c ON c.id = tenant_id),
stock AS (SELECT name, strip_accents({normalize_text("name")}) AS loose FROM v_devices JOIN tenants ON _key = tenant_key)
SELECT customer_name, times_listed,
       (SELECT count(*) FROM faults WHERE name = customer_name) AS deficiency_rows,
       (SELECT count(*) FROM stock WHERE name = customer_name) AS inventory_rows,
       (SELECT count(*) FROM faults WHERE loose = loose_entry) AS loose_deficiency_rows,
       (SELECT count(*) FROM stock WHERE loose = loose_entry) AS loose_inventory_rows
FROM entries"""

CUSTOMER_SOURCE_RECONCILIATION = f"""WITH {INSPECTED_DEVICES_CTE},
by_name AS (
    SELECT {normalize_text("name")} AS name_key, count(id) AS customer_count, count(_key) AS tenant_count,
           count(DISTINCT name) AS spellings
    FROM (FROM customers UNION ALL BY NAME FROM tenants) WHERE name IS NOT NULL GROUP BY ALL)
SELECT name_key, customer_count, tenant_count,
       (SELECT count(DISTINCT s.id) FROM sightings s JOIN customers c ON c.id = tenant_id
        WHERE {normalize_text("name")} = name_key)
           AS inspected_devices,
       (SELECT count(*) FROM v_devices JOIN tenants ON _key = tenant_key
        WHERE {normalize_text("name")} = name_key) AS registered_devices,
       CASE WHEN tenant_count = 0 THEN 'customers_only' WHEN customer_count = 0 THEN 'tenants_only'
            WHEN spellings = 1 THEN 'same' ELSE 'respelled' END AS status
FROM by_name"""

MERGED_BUILDING_NAMES = """
SELECT c.name AS customer_name, b.name AS building_name, count(DISTINCT (tenant_id, building_id)) AS site_count,
       list_sort(list(DISTINCT tenant_id)) AS tenant_ids, list_sort(list(DISTINCT building_id)) AS building_ids,
       count(DISTINCT inspection_id) AS inspection_count, count(DISTINCT deficiency_id) AS deficiency_count
FROM (SELECT tenant_id, building_id, id AS inspection_id FROM inspections
      UNION ALL BY NAME SELECT tenant_id, building_id, id AS deficiency_id FROM deficiencies)
JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
WHERE c.name IS NOT NULL AND b.name IS NOT NULL GROUP BY c.name, b.name HAVING site_count > 1"""

MANUFACTURER_SPELLING_MAP = r"""
SELECT *, if(match_key = '', NULL, first(spelling)
    OVER (PARTITION BY match_key ORDER BY row_count DESC, spelling)) AS canonical
FROM (SELECT manufacturer AS spelling, count(*) AS row_count,
             regexp_replace(lower(manufacturer), '[^\p{L}\p{Nd}]', '', 'g') AS match_key
      FROM (SELECT manufacturer FROM devices UNION ALL SELECT manufacturer FROM v_devices)
      WHERE manufacturer IS NOT NULL GROUP BY manufacturer)"""

DEVICE_TYPE_KEYS = f"""
WITH labels AS (
    SELECT 'deficiencies' AS source, device_type AS raw_type, count(*) AS row_count, {RATE_TYPE_KEY} AS rate_key,
           {MODE_TYPE_KEY} AS mode_key
    FROM deficiencies WHERE device_type IS NOT NULL GROUP BY device_type
    UNION ALL SELECT 'devices', type, count(*), {SINGULAR_TYPE_KEY}, {SINGULAR_TYPE_KEY} FROM devices WHERE type IS NOT NULL
    GROUP BY type)
SELECT *, EXISTS (FROM labels o WHERE o.source <> l.source AND o.rate_key = l.rate_key) AS rate_matched,
          EXISTS (FROM labels o WHERE o.source <> l.source AND o.mode_key = l.mode_key) AS mode_matched
FROM labels l"""

# DuckDB's levenshtein operates on bytes, so each pair's characters are first mapped to single-byte characters.
DEVICE_TYPE_SUGGESTIONS = f"""WITH {FAILURES_CTE}, {INSPECTED_DEVICES_CTE},
inspected AS (SELECT DISTINCT building_id, device_type FROM sightings),
unmatched AS (
    SELECT building_id, device_type, count(DISTINCT id) AS deficiency_count
    FROM failures ANTI JOIN inspected USING (building_id, device_type)
    WHERE building_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT building_id, u.device_type, i.device_type AS suggested_type,
           array_to_string(list_distinct(string_split(u.device_type || i.device_type, '')), '') AS alphabet,
           (SELECT string_agg(chr(CAST(code AS INTEGER)), '') FROM range(1, 128) codes (code)) AS bytes
    FROM unmatched u JOIN inspected i USING (building_id)),
closest AS (
    SELECT building_id, device_type, suggested_type,
           CAST(levenshtein(translate(device_type, alphabet, bytes),
               translate(suggested_type, alphabet, bytes)) AS INTEGER) AS distance
    FROM compared WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY building_id, device_type ORDER BY distance, suggested_type) = 1)
SELECT * FROM unmatched LEFT JOIN closest USING (building_id, device_type)"""

COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, columns in (
        ("devices", "type manufacturer model"),
        ("deficiencies", "device_type device_description summary_status"),
        ("deficiency_stages", "failure_types note"),
        ("v_devices", "type manufacturer model"),
    )
    for column in columns.split()
)

CREATED_TEXT_CHECK = f"""
SELECT _id, created,
       CASE WHEN created IS NULL THEN 'missing' WHEN {CREATED_DATE} IS NULL THEN 'bad'
            WHEN strftime(try_cast(created AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = created THEN 'strict'
                ELSE 'lenient' END AS verdict,
       if(verdict = 'strict', try_cast(created AS TIMESTAMP), NULL) AS created_at,
       CAST(year({CREATED_DATE}) AS INTEGER) AS year
FROM v_devices"""

SLICE_DOUBLE_COUNTS = f"""WITH {INSPECTED_DEVICES_CTE}
SELECT tenant_id,
       count(DISTINCT (slice_id, id)) FILTER (failed) AS sliced_failures,
       count(DISTINCT id) FILTER (failed) AS distinct_failures,
       count(DISTINCT (slice_id, id)) FILTER (NOT failed) AS sliced_devices,
       count(DISTINCT id) FILTER (NOT failed) AS distinct_devices,
       {rate("sliced_failures", "sliced_devices")} AS sliced_rate,
       {rate("distinct_failures", "distinct_devices")} AS distinct_rate
FROM (SELECT tenant_id, id, {slice_id_sql("last_updated_at", 2)} AS slice_id, true AS failed
      FROM deficiencies WHERE {in_period("last_updated_at")}
      UNION ALL SELECT tenant_id, id, {slice_id_sql("end_date", 4)}, false FROM sightings WHERE {in_period("end_date")})
WHERE tenant_id IS NOT NULL GROUP BY tenant_id"""

MISFILED_DEVICES = f"""WITH {INSPECTED_DEVICES_CTE}
SELECT *, first(building_id) OVER likeliest AS home_building_id,
       first(inspection_count) OVER likeliest AS home_inspection_count
FROM (SELECT id AS device_id, building_id, count(DISTINCT inspection_id) AS inspection_count
      FROM sightings WHERE building_id IS NOT NULL GROUP BY ALL)
WINDOW likeliest AS (PARTITION BY device_id ORDER BY inspection_count DESC, building_id)
QUALIFY building_id <> home_building_id"""


def _load_outcomes_sql(
    parent: str, date_column: str, child: str, foreign_key: str
) -> str:
    return f"""(WITH parents AS (
    SELECT id, copies, CASE
        WHEN NOT EXISTS (FROM customers c WHERE c.id = tenant_id) THEN 'no_customer'
        WHEN NOT EXISTS (FROM buildings b WHERE b.id = building_id) THEN 'no_building'
        WHEN {date_column} IS NULL THEN 'undated' ELSE 'loaded' END AS outcome
    FROM (SELECT *, count(*) AS copies FROM {parent} GROUP BY ALL))
SELECT '{parent}' AS table_name, copies, outcome FROM parents
UNION ALL
SELECT '{child}', copies, CASE
    WHEN {foreign_key} IN (SELECT id FROM parents WHERE outcome = 'loaded') THEN 'loaded'
    WHEN {foreign_key} IN (SELECT id FROM parents) THEN 'parent_rejected' ELSE 'no_parent' END
FROM (SELECT *, count(*) AS copies FROM {child} GROUP BY ALL))"""


VALIDATED_SOURCE_LOAD = f"""
WITH judged AS (
    {_load_outcomes_sql("inspections", "end_date", "devices", "inspection_id")}
    UNION ALL {_load_outcomes_sql("deficiencies", "last_updated_at", "deficiency_stages", "deficiency_id")})
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', CAST(sum(copies - 1) AS BIGINT) FROM judged WHERE copies > 1 GROUP BY table_name"""
