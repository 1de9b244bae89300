"""DuckDB reference queries that define the expected output of the standard reports."""

from emberline.plans.sql import (
    CREATED_DATE,
    GRAPH_CTE,
    IS_LISTED_MODEL,
    MODE_TYPE_KEY,
    MODELS,
    PHRASES_CTE,
    RATE_TYPE_KEY,
    SINGULAR_TYPE_KEY,
    in_period,
    slice_id_sql,
)

SCOPE_CTE = f"""listed_deficiencies AS (
    SELECT {slice_id_sql("last_updated_at", 2)} AS slice_id, c.name AS customer_name, b.name AS building_name, f.*
    FROM deficiencies f JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
    WHERE c.name IN (FROM customer_filter) AND {in_period("last_updated_at")}),
listed_devices AS (
    SELECT {slice_id_sql("end_date", 4)} AS slice_id, c.name AS customer_name, b.name AS building_name, d.*
    FROM devices d JOIN inspections i ON i.id = inspection_id
    JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
    WHERE c.name IN (FROM customer_filter) AND {in_period("end_date")})"""

RATES_CTE = f"""{SCOPE_CTE},
deficiency_extract AS (
    SELECT * REPLACE ({RATE_TYPE_KEY} AS device_type)
    FROM (SELECT DISTINCT slice_id, customer_name, building_name, id, device_type, summary_status
          FROM listed_deficiencies)),
device_extract AS (
    SELECT * EXCLUDE (type), {SINGULAR_TYPE_KEY} AS device_type
    FROM (SELECT DISTINCT slice_id, customer_name, building_name, id, type FROM listed_devices)),
failure_counts AS (
    SELECT * FROM (
        SELECT customer_name, building_name, device_type, count(*) AS failure_count FROM deficiency_extract
        GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
device_counts AS (
    SELECT * FROM (
        SELECT customer_name, building_name, device_type, count(*) AS device_count FROM device_extract GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
paired_counts AS (
    SELECT *, false AS is_total FROM failure_counts LEFT
    JOIN device_counts USING (customer_name, building_name, device_type)
    UNION ALL
    SELECT 'Grand Total', '', '', CAST(sum(failure_count) AS BIGINT),
           (SELECT CAST(sum(device_count) AS BIGINT) FROM device_counts), true
    FROM failure_counts HAVING count(*) > 0),
rates AS (
    SELECT *, round_even(failure_count / device_count * 100 * 100, 0) / 100 AS "percent",
           coalesce(CAST("percent" AS VARCHAR), 'nan') || '%' AS label
    FROM paired_counts)"""

MODES_CTE = f"""{SCOPE_CTE},
modes AS (
    SELECT * EXCLUDE (slice_id, id) REPLACE ({MODE_TYPE_KEY} AS device_type), count(*) AS failure_count
    FROM (SELECT DISTINCT slice_id, id, customer_name, building_name, device_type, device_description, failure_types,
                 note
          FROM listed_deficiencies JOIN deficiency_stages ON deficiency_id = id)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
modes_with_total AS (
    SELECT *, false AS is_total FROM modes
    UNION ALL SELECT 'Grand Total', '', '', '', '', '', CAST(sum(failure_count) AS BIGINT), true FROM modes
    HAVING count(*) > 0),
models AS (
    SELECT customer_name, building_name, {SINGULAR_TYPE_KEY} AS device_type, manufacturer, model, count(*) AS device_count
    FROM (SELECT DISTINCT * EXCLUDE (inspection_id) FROM listed_devices)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
modes_with_models AS (
    SELECT row_number() OVER (
        ORDER BY customer_name, building_name, device_type, device_description, failure_types, note, manufacturer, model
    ) - 1 AS row_id, *
    FROM modes LEFT JOIN models USING (customer_name, building_name, device_type))"""

_PARENT_ATTRIBUTES = {
    "id": "instance_id",
    **{name: name for name in ("manufacturer", "make", "model", "type", "serial")},
}
_PARENT_COLUMNS = ", ".join(
    f"v.{attribute} AS parent_device_{name}"
    for name, attribute in _PARENT_ATTRIBUTES.items()
)
_PARENT_OR_UNKNOWN = ", ".join(
    f"if(parents._id IS NULL, 'unknown', parent_device_{name}) AS parent_device_{name}"
    for name in _PARENT_ATTRIBUTES
)

MODEL_PIVOT_COLUMNS = ",\n".join(
    f"CAST(sum(CAST(instance_id IS NOT NULL AS INTEGER)) FILTER (model = '{model}') AS BIGINT) AS model_{model.lower()}"
    for model in MODELS
)

INVENTORY_CTE = f"""{GRAPH_CTE},
parents AS (
    SELECT _to AS _id, {_PARENT_COLUMNS}
    FROM edges LEFT JOIN vertices v ON v._id = _from WHERE v.type IS DISTINCT FROM 'buildings'
    QUALIFY row_number() OVER (PARTITION BY _to ORDER BY _from) = 1),
device_records AS (
    SELECT tenant_key AS customer_id, tenants.name AS customer_name, {_PARENT_OR_UNKNOWN}, building_id, building_name,
           instance_id AS device_id, type AS device_type, manufacturer AS device_manufacturer, make AS device_make,
           model AS device_model, CAST(year({CREATED_DATE}) AS INTEGER) AS year
    FROM v_devices d JOIN tenants ON _key = tenant_key JOIN placements ON placements._id = d._id
    LEFT JOIN parents ON parents._id = d._id),
inventory AS (
    SELECT * FROM device_records
    WHERE customer_name IN (FROM customer_filter) AND device_{IS_LISTED_MODEL}
      AND customer_id <> 'unknown' AND building_id IS DISTINCT FROM 'unknown'),
model_pivot AS (
    SELECT * FROM (
        SELECT customer_name, building_name, device_type, device_manufacturer, year, {MODEL_PIVOT_COLUMNS}
        FROM (SELECT *, device_id AS instance_id, device_model AS model FROM inventory) GROUP BY ALL)
    WHERE COLUMNS(['building_name', 'device_type', 'device_manufacturer', 'year']) IS NOT NULL)"""

DEFICIENCY_RAW = f"WITH {RATES_CTE} SELECT * FROM deficiency_extract"

DEVICE_RAW = f"WITH {RATES_CTE} SELECT * FROM device_extract"

FAILURE_RATE = f"""WITH {RATES_CTE}
SELECT customer_name, building_name, device_type, failure_count, device_count, label AS failure_rate, is_total
FROM rates"""

FAILURE_MODE_COUNTS = f"WITH {MODES_CTE} SELECT * FROM modes_with_total"

INSPECTED_MODEL_COUNTS = f"""WITH {MODES_CTE}
SELECT *, false AS is_total FROM models
UNION ALL SELECT 'Grand Total', '', '', '', '', CAST(sum(device_count) AS BIGINT), true FROM models
HAVING count(*) > 0"""

FAILURE_MODE = f"""WITH {MODES_CTE}, {PHRASES_CTE}
SELECT row_id, customer_name, building_name, device_type, failure_types, manufacturer, model, note, phrases AS comment
FROM modes_with_models JOIN note_phrases USING (note)
UNION ALL SELECT count(*), 'Grand Total', '', '', '', '', '', '', NULL FROM modes_with_models HAVING count(*) > 0"""

INVENTORY_RAW = f"WITH {INVENTORY_CTE} SELECT * FROM inventory"

INVENTORY_PIVOT = f"WITH {INVENTORY_CTE} SELECT * FROM model_pivot"

REPORT_BUNDLE_RUN = f"""
SELECT 'deficiency_raw' AS table_name, 'failure_rate' AS job, count(*) AS row_count FROM ({DEFICIENCY_RAW})
UNION ALL SELECT 'device_raw', 'failure_rate', count(*) FROM ({DEVICE_RAW})
UNION ALL SELECT 'failure_rate', 'failure_rate', count(*) FROM ({FAILURE_RATE})
UNION ALL SELECT 'failure_mode', 'failure_mode', count(*) FROM ({FAILURE_MODE})
UNION ALL SELECT 'inventory_raw', 'inventory', count(*) FROM ({INVENTORY_RAW})
UNION ALL SELECT 'inventory_pivot', 'inventory', count(*) FROM ({INVENTORY_PIVOT})"""

STAGE_NOTES_CSV_EXPORT = "SELECT * FROM deficiency_stages"

REPORT_SINK = f"""
SELECT 'inspections' AS table_name, CAST(year(end_date) AS INTEGER) AS year, count(*) AS row_count FROM inspections
GROUP BY 2
UNION ALL
SELECT 'deficiencies', CAST(year(last_updated_at) AS INTEGER), count(*) FROM deficiencies
WHERE {in_period("last_updated_at")} GROUP BY 2"""

FETCHED_COUNTS = f"""WITH {SCOPE_CTE},
fetched AS (
    SELECT 'inspections' AS table_name, c.name AS customer_name, i.id
    FROM inspections i JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
    WHERE c.name IN (FROM customer_filter) AND {in_period("end_date")}
    UNION ALL SELECT 'devices', customer_name, id FROM listed_devices
    UNION ALL SELECT 'deficiencies', customer_name, id FROM listed_deficiencies
    UNION ALL SELECT 'deficiency_stages', customer_name, id
    FROM deficiency_stages JOIN (SELECT DISTINCT id, customer_name FROM listed_deficiencies) ON id = deficiency_id)
SELECT table_name, customer_name, count(*) AS row_count, count(DISTINCT id) AS id_count FROM fetched GROUP BY ALL"""
