"""DuckDB reference queries for the ownership jobs."""

from emberline.plans.sql import GRAPH_CTE

_REACHABLE_CTE = """reachable AS (
    SELECT _from, _to FROM edges UNION SELECT r._from, e._to FROM reachable r JOIN edges e ON e._from = r._to)"""

# Breadth-first search from every node: each pair is added only the first time it is reached.
_DISTANCES_CTE = """distances (_from, _to, hops) USING KEY (_from, _to) AS (
    SELECT _from, _to, 1 FROM edges
    UNION ALL
    SELECT DISTINCT d._from, e._to, d.hops + 1 FROM distances d JOIN edges e ON e._from = d._to
    WHERE NOT EXISTS (FROM recurring.distances known WHERE known._from = d._from AND known._to = e._to))"""

UNPLACED_DEVICES = f"""WITH {GRAPH_CTE}
SELECT * FROM (
    SELECT _id, tenant_key, instance_id, CASE
        WHEN tenant_key IS NULL OR tenant_key = 'unknown' OR tenant_key NOT IN (SELECT _key
            FROM tenants) THEN 'no_tenant'
        WHEN _id NOT IN (SELECT _to FROM edges) THEN 'no_owner'
        WHEN depth IS NULL AND _id NOT IN (SELECT _to FROM edges JOIN vertices v ON v._id = _from) THEN 'owners_missing'
        WHEN depth IS NULL THEN 'no_building'
        WHEN building_id = 'unknown' THEN 'unknown_building' END AS reason
    FROM v_devices LEFT JOIN placements USING (_id))
WHERE reason IS NOT NULL"""

OWNERSHIP_CONFLICTS = f"""WITH {GRAPH_CTE},
parent_lists AS (
    SELECT _to AS _id, list(_from ORDER BY _from) AS parents FROM edges
    WHERE _from NOT IN (SELECT v._id FROM vertices v WHERE type = 'buildings') GROUP BY _to),
building_lists AS (SELECT _id, list_sort(list(DISTINCT building_vertex)) AS found FROM buildings_above GROUP BY _id)
SELECT _id, coalesce(parents, []) AS parents, coalesce(found, []) AS buildings
FROM v_devices LEFT JOIN parent_lists USING (_id) LEFT JOIN building_lists USING (_id)
WHERE len(parents) > 1 OR len(found) > 1"""

OWNERSHIP_EDGE_AUDIT = f"""WITH {GRAPH_CTE}
SELECT e.*, a._id IS NULL AS owner_missing, b._id IS NULL AS owned_missing, _from = _to AS self_loop,
       coalesce(a.tenant_key <> b.tenant_key, false) AS cross_tenant
FROM (SELECT _from, _to, count(*) AS copies FROM owns GROUP BY ALL) e
LEFT JOIN vertices a ON a._id = _from LEFT JOIN vertices b ON b._id = _to
WHERE copies > 1 OR owner_missing OR owned_missing OR self_loop OR cross_tenant"""

BUILDING_AT_ANY_DEPTH = f"""WITH RECURSIVE {GRAPH_CTE}, {_DISTANCES_CTE}
SELECT _id, building_vertex, building_name, depth FROM v_devices LEFT JOIN (
    SELECT _to, _from AS building_vertex, name AS building_name, hops AS depth
    FROM distances JOIN vertices ON _id = _from AND type = 'buildings'
    QUALIFY row_number() OVER (PARTITION BY _to ORDER BY hops, _from) = 1
) ON _to = _id"""

OWNERSHIP_COMPONENTS = f"""WITH RECURSIVE {GRAPH_CTE},
neighbours AS (SELECT _from, _to FROM edges UNION SELECT _to, _from FROM edges),
least_known (node, component) USING KEY (node) AS (
    SELECT _id, _id FROM (SELECT _id FROM vertices UNION SELECT _from FROM neighbours)
    UNION ALL
    SELECT _to, min(news.component) FROM least_known news JOIN neighbours ON _from = news.node
    JOIN recurring.least_known known ON known.node = _to WHERE news.component < known.component GROUP BY _to)
SELECT node, component, count(*) OVER whole AS node_count,
       count(*) FILTER (type = 'buildings') OVER whole AS building_count,
       count(DISTINCT tenant_key) OVER whole AS tenant_count
FROM least_known LEFT JOIN vertices ON _id = node WINDOW whole AS (PARTITION BY component)"""

OWNERSHIP_CYCLES = f"""WITH RECURSIVE {GRAPH_CTE}, {_REACHABLE_CTE},
members AS (
    SELECT there._from AS node, min(there._to) AS cycle_group, count(*) AS group_size
    FROM reachable there JOIN reachable back ON back._from = there._to AND back._to = there._from GROUP BY ALL),
entered AS (
    SELECT inside.cycle_group FROM edges JOIN members inside ON inside.node = _to LEFT
    JOIN members owner ON owner.node = _from
    WHERE owner.cycle_group IS DISTINCT FROM inside.cycle_group)
SELECT *, cycle_group IN (FROM entered) AS owned_from_outside FROM members"""

DOWNSTREAM_DEVICES = f"""WITH RECURSIVE {GRAPH_CTE}, {_DISTANCES_CTE}
SELECT _id, type, model, count(*) FILTER (hops = 1) AS direct_count, count(*) AS dependant_count, max(hops) AS max_depth
FROM v_devices JOIN distances ON _from = _id WHERE _to <> _id AND _to IN (SELECT d._id FROM v_devices d) GROUP BY ALL"""
