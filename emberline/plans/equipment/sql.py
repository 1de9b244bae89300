"""Reference DuckDB SQL for the expected output of the equipment jobs."""

from emberline.plans.sql import (
    CREATED_DATE,
    FAILURES_CTE,
    GRAPH_CTE,
    RUN_DATE,
    INSPECTED_DEVICES_CTE,
    SINGULAR_TYPE_KEY,
    normalize_text,
    in_period,
)

INSTALLED_BASE_GROWTH = f"""
WITH dated AS (
    SELECT * FROM (SELECT _id, tenant_key, model, year({CREATED_DATE}) AS year FROM v_devices WHERE year <= 2024)
    WHERE COLUMNS(*) IS NOT NULL),
all_years AS (
    SELECT tenant_key, model, CAST(unnest(range(min(year), 2025)) AS INTEGER) AS year FROM dated
    GROUP BY tenant_key, model),
totals AS (
    SELECT tenant_key, model, year, count(_id) AS added,
           CAST(sum(count(_id)) OVER (PARTITION BY tenant_key, model ORDER BY year) AS BIGINT) AS installed
    FROM all_years LEFT JOIN dated USING (tenant_key, model, year) GROUP BY tenant_key, model, year)
SELECT *, added / lag(installed) OVER (PARTITION BY tenant_key, model ORDER BY year) AS growth FROM totals"""

REPLACEMENT_CANDIDATES = f"""WITH {GRAPH_CTE},
dated AS (
    SELECT building_vertex, building_name, model, {CREATED_DATE} <= DATE '2014-06-01' AS is_old
    FROM v_devices JOIN placements USING (_id) WHERE is_old IS NOT NULL)
SELECT building_vertex, building_name, count(*) AS device_count, count(*) FILTER (is_old) AS old_count,
       old_count / device_count AS old_share,
       (SELECT model FROM dated o WHERE o.building_vertex = d.building_vertex AND o.is_old AND o.model IS NOT NULL
        GROUP BY model ORDER BY count(*) DESC, model LIMIT 1) AS top_old_model
FROM dated d GROUP BY building_vertex, building_name HAVING 2 * old_count >= device_count"""

MANUFACTURER_SHARE = f"""
SELECT tenant_key, name AS customer_name, type AS device_type, CAST(sum(units) AS BIGINT) AS device_count,
       count(*) AS manufacturer_count, first(maker ORDER BY units DESC, maker) AS leader, max(part) AS leader_share,
       sum(part * part) AS concentration
FROM (SELECT tenant_key, type, {normalize_text("manufacturer")} AS maker, count(*) AS units,
             count(*) / sum(count(*)) OVER (PARTITION BY tenant_key, type) AS part
      FROM v_devices WHERE type IS NOT NULL AND maker <> '' GROUP BY tenant_key, type, maker)
JOIN tenants ON _key = tenant_key GROUP BY ALL"""

PARENT_CHILD_MODELS = """
SELECT parent_manufacturer, parent_model, child_manufacturer, child_model, count(*) AS link_count,
       count(DISTINCT _from) AS parent_count, count(DISTINCT _to) AS child_count, max(siblings) AS max_children
FROM (SELECT _from, _to, p.manufacturer AS parent_manufacturer, p.model AS parent_model,
             c.manufacturer AS child_manufacturer, c.model AS child_model,
             count(*) OVER (PARTITION BY _from, c.manufacturer, c.model) AS siblings
      FROM (SELECT DISTINCT * FROM owns WHERE _from <> _to) JOIN v_devices p ON p._id = _from
      JOIN v_devices c ON c._id = _to)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

INVENTORY_INSPECTION_RECONCILIATION = f"""WITH {GRAPH_CTE}, {INSPECTED_DEVICES_CTE},
both_sources AS (
    SELECT name AS customer, building_name AS building, type, _id, NULL AS device_id
    FROM v_devices JOIN placements USING (_id) JOIN tenants ON _key = tenant_key
    UNION ALL
    SELECT c.name, b.name, type, NULL, s.id
    FROM sightings s JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
    WHERE end_date >= DATE '2023-06-01' AND end_date < {RUN_DATE})
SELECT {normalize_text("customer")} AS customer_name, {normalize_text("building")} AS building_name, {normalize_text("type")} AS device_type,
       count(_id) AS registered_count, count(DISTINCT device_id) AS inspected_count,
       registered_count - inspected_count AS difference
FROM both_sources WHERE customer IS NOT NULL AND building IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2, 3"""

DUPLICATE_DEVICE_GROUPS = f"""
WITH RECURSIVE records AS (SELECT _id, tenant_key, instance_id, {normalize_text("serial")} AS serial FROM v_devices),
links AS (
    SELECT a._id, b._id AS other FROM records a JOIN records b USING (tenant_key, instance_id) WHERE instance_id <> ''
    UNION SELECT a._id, b._id FROM records a JOIN records b USING (tenant_key, serial) WHERE length(serial) >= 6),
linked AS (
    SELECT * FROM links WHERE _id <> other UNION SELECT l._id, n.other FROM linked l JOIN links n ON n._id = l.other)
SELECT _id, tenant_key, min(other) AS group_id, count(*) AS group_size FROM linked JOIN v_devices USING (_id)
GROUP BY ALL"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single-byte characters.
BUILDING_CROSSWALK = f"""WITH {GRAPH_CTE}, {INSPECTED_DEVICES_CTE},
equipment AS (
    SELECT building_vertex, building_name, tenant_key, model FROM buildings_above JOIN v_devices USING (_id)
    WHERE building_vertex IN (SELECT _id FROM v_buildings)),
named_pairs AS (
    SELECT DISTINCT building_id, building_vertex, inspected_name, registered_name
    FROM (SELECT DISTINCT building_id, {normalize_text("c.name")} AS customer, {normalize_text("b.name")} AS inspected_name
          FROM inspections JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id)
    JOIN (SELECT DISTINCT building_vertex, {normalize_text("name")} AS customer, {normalize_text("building_name")} AS registered_name
          FROM equipment JOIN tenants ON _key = tenant_key) USING (customer)
    WHERE customer <> '' AND inspected_name <> '' AND registered_name <> ''),
candidates AS (
    SELECT building_id, building_vertex, CAST(levenshtein(
        translate(inspected_name, alphabet, bytes), translate(registered_name, alphabet, bytes)) AS INTEGER) AS distance
    FROM (SELECT *, array_to_string(list_distinct(string_split(inspected_name || registered_name, '')), '') AS alphabet,
                 (SELECT string_agg(chr(CAST(code AS INTEGER)), '') FROM range(1, 128) codes (code)) AS bytes
          FROM named_pairs)
    WHERE distance <= 2),
scored AS (
    SELECT candidates.*,
           coalesce(len(list_intersect(seen, listed)) / len(list_distinct(seen || listed)), 0) AS similarity
    FROM candidates
    LEFT JOIN (SELECT building_id, list(DISTINCT model) AS seen FROM sightings WHERE model IS NOT NULL GROUP BY ALL)
        USING (building_id)
    LEFT JOIN (SELECT building_vertex, list(DISTINCT model) AS listed FROM equipment WHERE model IS NOT NULL GROUP BY 1)
        USING (building_vertex)),
partners AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY distance, similarity DESC, building_vertex) = 1
        AND row_number() OVER (PARTITION BY building_vertex ORDER BY distance, similarity DESC, building_id) = 1)
SELECT * FROM (SELECT id AS building_id FROM buildings) LEFT JOIN partners USING (building_id)"""

FAILURE_RATE_BY_AGE = f"""WITH {GRAPH_CTE}, {FAILURES_CTE},
exposures AS (
    SELECT *, count(*) OVER (PARTITION BY customer, building, device_type, year) AS at_risk
    FROM (SELECT *, unnest(range(greatest(created_in + 1, 2019), 2025)) AS year
          FROM (SELECT {normalize_text("name")} AS customer, {normalize_text("building_name")} AS building,
                       {SINGULAR_TYPE_KEY} AS device_type, year({CREATED_DATE}) AS created_in
                FROM v_devices JOIN placements USING (_id) JOIN tenants ON _key = tenant_key)
          WHERE COLUMNS(*) IS NOT NULL)),
raised AS (
    SELECT customer, building, device_type, year(raised_at) AS year, count(*) AS deficiency_count
    FROM (SELECT {normalize_text("c.name")} AS customer, {normalize_text("b.name")} AS building, device_type, f.id,
                 min(last_updated_at) AS raised_at
          FROM failures f JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id GROUP BY ALL)
    WHERE {in_period("raised_at")} GROUP BY ALL)
SELECT *, 100 * failures / device_years AS failure_rate
FROM (SELECT device_type, CAST(year - created_in AS INTEGER) AS age_years,
             sum(if(year = 2024, 152 / 366, 1)) AS device_years,
             sum(coalesce(deficiency_count / at_risk, 0)) AS failures
      FROM exposures LEFT JOIN raised USING (customer, building, device_type, year) GROUP BY ALL)"""
