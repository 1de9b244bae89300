"""Reference DuckDB SQL for each streaming job's output once all input has been processed."""

from emberline.plans.reliability.sql import FAILURES_AND_DEVICES_CTE, COUNTS_AND_RATE
from emberline.plans.sql import CREATED_DATE, GRAPH_CTE, IS_CLOSED, IS_LISTED_MODEL

STREAM_FAILURE_RATE = f"""WITH {FAILURES_AND_DEVICES_CTE}
SELECT tenant_id, building_id, device_type, {COUNTS_AND_RATE}
FROM both_sides WHERE tenant_id IS NOT NULL AND building_id IS NOT NULL AND device_type IS NOT NULL
GROUP BY tenant_id, building_id, device_type HAVING failure_count > 0"""

STREAM_WEEKLY_DEFICIENCIES = f"""
SELECT tenant_id, CAST(date_trunc('week', last_updated_at) AS DATE) AS week_start, count(*) AS update_count,
       count(*) FILTER ({IS_CLOSED}) AS closing_count
FROM (SELECT DISTINCT * FROM deficiencies) WHERE tenant_id IS NOT NULL AND last_updated_at IS NOT NULL GROUP BY ALL"""

STREAM_OPEN_DEFICIENCIES = f"""
SELECT building_id, count(*) FILTER (NOT closed) AS open_count, count(*) FILTER (closed) AS closed_count,
       max(latest) AS last_update
FROM (SELECT building_id, id, max(last_updated_at) AS latest,
             last({IS_CLOSED} ORDER BY last_updated_at, {IS_CLOSED}) AS closed
      FROM deficiencies WHERE building_id IS NOT NULL AND last_updated_at IS NOT NULL GROUP BY ALL)
GROUP BY building_id"""

STREAM_DEFICIENCY_BURSTS = """
WITH updates AS (
    SELECT *, last_updated_at > lag(last_updated_at)
        OVER (PARTITION BY building_id ORDER BY last_updated_at) + INTERVAL 72 HOUR AS starts
    FROM deficiencies WHERE building_id IS NOT NULL AND last_updated_at IS NOT NULL)
SELECT building_id, min(last_updated_at) AS first_update, max(last_updated_at) AS last_update,
       count(DISTINCT id) AS deficiency_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY building_id ORDER BY last_updated_at) AS episode
      FROM updates)
GROUP BY building_id, episode HAVING deficiency_count >= 5"""

STREAM_INSPECTION_FOLLOWUPS = """
SELECT DISTINCT i.id AS inspection_id, f.id AS deficiency_id, last_updated_at, building_id, end_date
FROM inspections i JOIN deficiencies f USING (building_id)
WHERE last_updated_at >= end_date AND last_updated_at < end_date + INTERVAL 7 DAY"""

STREAM_INVENTORY_COUNTS = f"""WITH {GRAPH_CTE},
nearest AS (
    SELECT * FROM buildings_above WHERE building_vertex IN (SELECT b._id FROM v_buildings b)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY depth, building_vertex) = 1)
SELECT tenant_key, building_id, model, CAST(year({CREATED_DATE}) AS INTEGER) AS year, count(instance_id) AS device_count
FROM v_devices JOIN nearest USING (_id)
WHERE {IS_LISTED_MODEL} AND tenant_key <> 'unknown' AND building_id <> 'unknown' AND year IS NOT NULL GROUP BY ALL"""
