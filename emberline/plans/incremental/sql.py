"""Reference DuckDB SQL for the expected final state of the incremental tables."""

from emberline.plans.sql import (
    INSPECTED_DEVICES_CTE,
    normalize_text,
    in_period,
    rate,
    slice_id_sql,
)

DEFICIENCY_CURRENT_UPSERT = """
SELECT * FROM deficiencies QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY last_updated_at DESC NULLS LAST, summary_status DESC NULLS LAST, device_type DESC NULLS LAST,
             device_description DESC NULLS LAST, building_id DESC NULLS LAST, tenant_id DESC NULLS LAST
) = 1"""

DEFICIENCY_STATUS_HISTORY = f"""
WITH instants AS (
    SELECT id, last_updated_at AS valid_from, max({normalize_text("summary_status")}) AS status FROM deficiencies GROUP BY ALL),
starts AS (
    SELECT * FROM instants WHERE COLUMNS(*) IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY valid_from))
SELECT id, CAST(row_number() OVER life AS INTEGER) AS version, status, valid_from,
       lead(valid_from) OVER life AS valid_to,
       lead(valid_from) OVER life IS NULL AS is_current
FROM starts WINDOW life AS (PARTITION BY id ORDER BY valid_from)"""

_LATEST_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY end_date, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("building_id", "type", "manufacturer", "model")
)

DEVICE_REGISTER_MERGE = f"""WITH {INSPECTED_DEVICES_CTE}
SELECT id, min(end_date) AS first_seen, max(end_date) AS last_seen, {_LATEST_ATTRIBUTES}
FROM sightings WHERE end_date IS NOT NULL GROUP BY id"""

FAILURE_RATE_REFRESH = f"""WITH {INSPECTED_DEVICES_CTE},
counted AS (
    SELECT tenant_id, building_id, last_updated_at AS dated, [{slice_id_sql("last_updated_at", 2)}, id] AS unit,
           true AS failed
    FROM deficiencies
    UNION ALL SELECT tenant_id, building_id, end_date, [{slice_id_sql("end_date", 4)}, id], false FROM sightings)
SELECT tenant_id, building_id,
       count(DISTINCT unit) FILTER (failed AND dated < DATE '2023-07-01') AS old_failure_count,
       count(DISTINCT unit) FILTER (NOT failed AND dated < DATE '2023-07-01') AS old_device_count,
       count(DISTINCT unit) FILTER (failed) AS failure_count, count(DISTINCT unit) FILTER (NOT failed) AS device_count,
       {rate("failure_count", "device_count")} AS failure_rate,
       CASE WHEN old_failure_count = 0 THEN 'new'
            WHEN old_failure_count = failure_count AND old_device_count = device_count THEN 'same'
                ELSE 'changed' END AS change
FROM counted WHERE {in_period("dated")} AND tenant_id IS NOT NULL AND building_id IS NOT NULL
GROUP BY tenant_id, building_id HAVING failure_count > 0"""
