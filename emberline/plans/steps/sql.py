"""Expected output of each report step, expressed as DuckDB SQL."""

from emberline.plans.reports.sql import (
    DEFICIENCY_RAW,
    FAILURE_MODE_COUNTS,
    INVENTORY_CTE,
    INVENTORY_RAW,
    MODEL_PIVOT_COLUMNS,
    MODES_CTE,
    RATES_CTE,
    SCOPE_CTE,
)
from emberline.plans.sql import (
    CREATED_DATE,
    GRAPH_CTE,
    IS_LISTED_MODEL,
    MODE_TYPE_KEY,
    PHRASES_CTE,
    RATE_TYPE_KEY,
    RUN_DATE,
    SINGULAR_TYPE_KEY,
    in_period,
    slice_id_sql,
)

INSPECTIONS_PER_LISTED_NAME = """
SELECT customer_name, count(DISTINCT i.id) AS inspection_count
FROM customer_filter LEFT JOIN customers c ON name = customer_name LEFT JOIN inspections i ON tenant_id = c.id
WHERE customer_name IS NOT NULL GROUP BY ALL"""

DEFICIENCIES_OF_LISTED_CUSTOMERS = """
SELECT * FROM deficiencies WHERE tenant_id IN (SELECT id FROM customers WHERE name IN (FROM customer_filter))"""

DEFICIENCIES_IN_PERIOD = (
    f"SELECT * FROM deficiencies WHERE {in_period('last_updated_at')}"
)

DEFICIENCIES_PER_SLICE = f"""
SELECT slice_id, make_date(2019 + 2 * slice_id, 1, 1) AS slice_start,
       least(make_date(2021 + 2 * slice_id, 1, 1), {RUN_DATE}) AS slice_end, count(*) AS row_count
FROM (SELECT {slice_id_sql("last_updated_at", 2)} AS slice_id FROM ({DEFICIENCIES_IN_PERIOD})) GROUP BY slice_id"""

SITES_SLICE_BY_SLICE = f"""
SELECT DISTINCT {slice_id_sql("end_date", 4)} AS slice_id, tenant_id, building_id FROM inspections
WHERE {in_period("end_date")}"""

DEVICES_OF_LISTED_MODELS = f"SELECT * FROM v_devices WHERE {IS_LISTED_MODEL}"

POSSIBLE_PARENTS = f"WITH {GRAPH_CTE} SELECT _id, type FROM vertices WHERE type IS DISTINCT FROM 'buildings'"

RESOLVED_DEVICES = f"""WITH {GRAPH_CTE}
SELECT _id, tenant_key AS customer_id, building_id FROM v_devices JOIN placements USING (_id)
JOIN tenants ON _key = tenant_key
WHERE tenant_key <> 'unknown' AND building_id IS DISTINCT FROM 'unknown'"""

NAMED_DEFICIENCIES = """
SELECT c.name AS customer_name, b.name AS building_name, f.*
FROM deficiencies f JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id"""

STAGED_DEFICIENCIES = f"""
SELECT DISTINCT id, customer_name, building_name, device_type, failure_types, note
FROM ({NAMED_DEFICIENCIES}) JOIN deficiency_stages ON deficiency_id = id"""

NAMED_DEVICES = """
SELECT c.name AS customer_name, b.name AS building_name, end_date, d.*
FROM devices d JOIN inspections i ON i.id = inspection_id
JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id"""

TENANT_DEVICES = "SELECT name AS customer_name, v_devices.* FROM v_devices JOIN tenants ON _key = tenant_key"

DEVICE_PARENTS = (
    f"WITH {INVENTORY_CTE} SELECT * FROM parents SEMI JOIN v_devices USING (_id)"
)

DEVICE_BUILDINGS = f"""WITH {GRAPH_CTE}
SELECT _id, building_id, building_name, depth FROM v_devices JOIN placements USING (_id)"""

DEVICE_BUILDINGS_OR_UNKNOWN = f"""WITH {GRAPH_CTE}
SELECT _id, building_id, building_name FROM v_devices JOIN placements USING (_id)
UNION ALL SELECT _id, 'unknown', 'unknown' FROM v_devices ANTI JOIN placements USING (_id)"""

DEVICE_RECORDS = f"WITH {INVENTORY_CTE} SELECT * FROM device_records"

FAILURE_AND_DEVICE_COUNTS = f"WITH {RATES_CTE} SELECT * FROM paired_counts"

MODES_WITH_CANDIDATE_MODELS = f"WITH {MODES_CTE} SELECT * FROM modes_with_models"

DEVICES_ONCE_PER_SLICE = f"""WITH {SCOPE_CTE}
SELECT DISTINCT slice_id, customer_name, building_name, type AS device_type, id FROM listed_devices"""

FAILING_DEVICE_TYPES = f"SELECT DISTINCT device_type FROM ({DEFICIENCY_RAW})"

DEFICIENCIES_PER_GROUP = f"WITH {RATES_CTE} SELECT * FROM failure_counts"

DEVICES_PER_GROUP = f"""WITH {RATES_CTE}
SELECT *, false AS is_total FROM device_counts
UNION ALL SELECT 'Grand Total', '', '', CAST(sum(device_count) AS BIGINT), true FROM device_counts
HAVING count(*) > 0"""

MODELS_BY_TYPE_AND_YEAR = f"""
SELECT type, CAST(year({CREATED_DATE}) AS INTEGER) AS year, {MODEL_PIVOT_COLUMNS}
FROM v_devices WHERE {IS_LISTED_MODEL} AND type IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

NUMBERED_FAILURE_MODES = f"""
SELECT *, row_number() OVER (
    ORDER BY is_total, customer_name, building_name, device_type, device_description, failure_types, note
) - 1 AS position
FROM ({FAILURE_MODE_COUNTS})"""

ORDERED_MODE_COUNTS = (
    f"SELECT * EXCLUDE (position) FROM ({NUMBERED_FAILURE_MODES}) ORDER BY position"
)

ORDERED_DEFICIENCY_EXTRACT = f"{DEFICIENCY_RAW} ORDER BY slice_id, id"

ORDERED_INVENTORY = f"{INVENTORY_RAW} ORDER BY customer_name"

RATE_TYPE_KEYS = (
    f"SELECT id, device_type, {RATE_TYPE_KEY} AS type_key FROM deficiencies"
)

MODE_TYPE_KEYS = (
    f"SELECT id, device_type, {MODE_TYPE_KEY} AS type_key FROM deficiencies"
)

SINGULAR_TYPE_KEYS = f"SELECT id, type, {SINGULAR_TYPE_KEY} AS type_key FROM devices"

NUMERIC_FAILURE_RATES = f"WITH {RATES_CTE} SELECT * EXCLUDE (label) FROM rates"

LABELLED_FAILURE_RATES = f"WITH {RATES_CTE} SELECT * FROM rates"

CREATION_TIMES = rf"""
SELECT _id, created, CASE WHEN {CREATED_DATE} IS NOT NULL AND substr(created, 12, 2) <> '24'
    THEN try_cast(regexp_replace(created, '(Z|[+-]\d\d:\d\d)?\s*$', '') AS TIMESTAMP) END AS created_at
FROM v_devices"""

CREATION_YEARS = (
    f"SELECT _id, created, CAST(year({CREATED_DATE}) AS INTEGER) AS year FROM v_devices"
)

DEVICES_UNDER_REPORT_NAMES = f"""
SELECT instance_id AS device_id, type AS device_type, manufacturer AS device_manufacturer, make AS device_make,
       model AS device_model, CAST(year({CREATED_DATE}) AS INTEGER) AS year
FROM v_devices"""

STAGE_COMMENTS = f"""WITH {PHRASES_CTE}
SELECT deficiency_id, failure_types, note, phrases AS comment FROM deficiency_stages LEFT
JOIN note_phrases USING (note)"""

PIVOT_WITH_BLANKS = f"""WITH {INVENTORY_CTE}
SELECT customer_name, building_name, device_type, device_manufacturer, year,
       coalesce(CAST(COLUMNS('^model_.*') AS VARCHAR), '')
FROM model_pivot"""
