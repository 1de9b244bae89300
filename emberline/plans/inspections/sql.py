"""Reference DuckDB SQL for the expected output of the inspection jobs."""

from emberline.plans.sql import (
    RAISED_CTE,
    RUN_DATE,
    INSPECTED_DEVICES_CTE,
    days_between,
    rate,
)

DEFICIENCY_LAST_INSPECTION = f"""WITH {RAISED_CTE}
SELECT r.id AS deficiency_id, r.building_id, raised_at, i.id AS inspection_id, end_date,
       {days_between("end_date", "raised_at")} AS days_since
FROM raised r LEFT JOIN inspections i ON i.building_id = r.building_id AND end_date <= raised_at
QUALIFY row_number() OVER (PARTITION BY r.id, r.building_id ORDER BY end_date DESC, i.id DESC) = 1"""

INSPECTION_YIELD = f"""WITH {RAISED_CTE}
SELECT *, {rate("deficiency_count", "device_count")} AS per_100_devices FROM (
    SELECT id AS inspection_id, building_id, end_date,
           (SELECT count(DISTINCT d.id) FROM devices d WHERE d.inspection_id = i.id) AS device_count,
           (SELECT count(*) FROM raised r WHERE r.building_id = i.building_id
               AND raised_at >= end_date AND raised_at < end_date + INTERVAL 30 DAY) AS deficiency_count
    FROM inspections i WHERE building_id IS NOT NULL AND end_date IS NOT NULL)"""

INSPECTION_GAPS = f"""
SELECT *, {days_between("gap_start", "gap_end")} AS gap_days, gap_end = {RUN_DATE} AS is_open FROM (
    SELECT id AS building_id, name AS building_name, gap_start,
           lead(gap_start, 1, {RUN_DATE}) OVER (PARTITION BY id ORDER BY gap_start) AS gap_end
    FROM buildings LEFT JOIN (
        SELECT DISTINCT building_id AS id, CAST(end_date AS DATE) AS gap_start FROM inspections
        WHERE end_date < {RUN_DATE}
    ) USING (id))
WHERE gap_start IS NULL OR gap_days > 395"""

INSPECTION_DEVICE_CHANGES = """
WITH pairs AS (
    SELECT id AS inspection_id, building_id,
           lag(id) OVER (PARTITION BY building_id ORDER BY end_date, id) AS previous_inspection_id
    FROM inspections WHERE building_id IS NOT NULL AND end_date IS NOT NULL QUALIFY previous_inspection_id IS NOT NULL),
seen AS (SELECT inspection_id AS visit, list(DISTINCT id) AS ids FROM devices GROUP BY ALL)
SELECT pairs.*, coalesce(len(list_intersect(this.ids, earlier.ids)), 0) AS kept_count,
       coalesce(len(this.ids), 0) - kept_count AS added_count,
       coalesce(len(earlier.ids), 0) - kept_count AS missing_count
FROM pairs LEFT JOIN seen this ON this.visit = inspection_id LEFT
JOIN seen earlier ON earlier.visit = previous_inspection_id"""

DEVICE_SERVICE_SURVIVAL = f"""WITH {INSPECTED_DEVICES_CTE},
units AS (
    SELECT device_type, {days_between("min(end_date)", "max(end_date)")} // 365 AS service_years,
           {days_between("max(end_date)", "max(max(end_date)) OVER (PARTITION BY building_id)")} > 730 AS gone
    FROM sightings WHERE device_type IS NOT NULL AND building_id IS NOT NULL AND end_date IS NOT NULL
    GROUP BY id, building_id, device_type),
life_table AS (
    SELECT device_type, service_years,
           (SELECT count(*) FROM units o
            WHERE o.device_type = u.device_type AND o.service_years >= u.service_years) AS at_risk,
           count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS censored
    FROM units u GROUP BY device_type, service_years)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY device_type ORDER BY service_years) AS survival
FROM life_table"""
