"""DuckDB reference queries that define the expected output of the reliability jobs."""

from emberline.plans.sql import (
    FAILURES_CTE,
    IS_CLOSED,
    RUN_DATE,
    INSPECTED_DEVICES_CTE,
    days_between,
    in_period,
    rate,
)

FAILURES_AND_DEVICES_CTE = f"""{FAILURES_CTE}, {INSPECTED_DEVICES_CTE},
both_sides AS (
    SELECT tenant_id, building_id, device_type, last_updated_at AS dated, id AS failure_id, NULL AS device_id
    FROM failures
    UNION ALL SELECT tenant_id, building_id, device_type, end_date, NULL, id FROM sightings)"""

COUNTS_AND_RATE = f"""count(DISTINCT failure_id) AS failure_count, count(DISTINCT device_id) AS device_count,
    {rate("failure_count", "device_count")} AS failure_rate"""

_CUSTOMER_MONTHS_CTE = """customer_months AS (
    SELECT id AS tenant_id, CAST(unnest(range(DATE '2018-12-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM customers)"""

_UNIT_COUNTS_CTE = f"""{FAILURES_CTE}, {INSPECTED_DEVICES_CTE},
stock AS MATERIALIZED (
    SELECT * FROM (
        SELECT building_id, device_type, manufacturer, model, count(DISTINCT id) AS units FROM sightings GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
products AS (
    SELECT device_type, manufacturer, model, CAST(sum(units) AS BIGINT) AS unit_count FROM stock GROUP BY ALL)"""

FAILURE_RATE_ROLLUP = f"""WITH {FAILURES_AND_DEVICES_CTE}
SELECT CASE grouping(tenant_id, building_id, device_type)
       WHEN 0 THEN 'detail' WHEN 1 THEN 'building' WHEN 3 THEN 'customer' WHEN 6 THEN 'type' ELSE 'total' END AS level,
       tenant_id, building_id, device_type, {COUNTS_AND_RATE}
FROM both_sides WHERE tenant_id IS NOT NULL AND building_id IS NOT NULL AND device_type IS NOT NULL
GROUP BY GROUPING SETS ((tenant_id, building_id, device_type), (tenant_id, building_id), (tenant_id), (device_type), ())
HAVING count(*) > 0"""

FAILURE_RATE_TREND = f"""WITH {FAILURES_AND_DEVICES_CTE}, {_CUSTOMER_MONTHS_CTE}
SELECT *, lag(failure_rate, 12) OVER (PARTITION BY tenant_id ORDER BY month) AS rate_year_before FROM (
    SELECT m.tenant_id, month, {COUNTS_AND_RATE}
    FROM customer_months m LEFT JOIN both_sides s
        ON s.tenant_id = m.tenant_id AND dated >= month - INTERVAL 11 MONTH AND dated < month + INTERVAL 1 MONTH
    WHERE year(month) >= 2019 GROUP BY m.tenant_id, month)"""

WORST_BUILDINGS = f"""WITH {FAILURES_AND_DEVICES_CTE}
SELECT tenant_id,
       CAST(row_number()
           OVER (PARTITION BY tenant_id ORDER BY failure_rate DESC, failure_count DESC,
                 building_id) AS INTEGER) AS rank,
       building_id, c.name AS customer_name, b.name AS building_name, failure_count, device_count, failure_rate
FROM (SELECT tenant_id, building_id, {COUNTS_AND_RATE} FROM both_sides WHERE {in_period("dated")}
      GROUP BY tenant_id, building_id)
JOIN customers c ON c.id = tenant_id JOIN buildings b ON b.id = building_id
WHERE failure_count >= 1 AND device_count >= 20 QUALIFY rank <= 10"""

BUILDING_EXCESS_FAILURES = f"""WITH {FAILURES_AND_DEVICES_CTE},
cells AS (
    SELECT building_id, device_type, count(DISTINCT failure_id) AS failed, count(DISTINCT device_id) AS units
    FROM both_sides
    WHERE building_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL HAVING units > 0)
SELECT building_id, CAST(sum(units) AS BIGINT) AS device_count, CAST(sum(failed) AS BIGINT) AS observed,
       sum(units * fleet_rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM cells JOIN (SELECT device_type, sum(failed) / sum(units) AS fleet_rate FROM cells GROUP BY ALL) USING (device_type)
GROUP BY building_id"""

MODEL_FAILURE_ATTRIBUTION = f"""WITH {_UNIT_COUNTS_CTE},
shares AS (
    SELECT *, units / sum(units) OVER (PARTITION BY id, building_id, device_type, failure_types) AS part
    FROM (SELECT DISTINCT id, building_id, device_type, failure_types FROM failures
          JOIN deficiency_stages ON deficiency_id = id)
    JOIN stock USING (building_id, device_type) WHERE failure_types IS NOT NULL)
SELECT device_type, manufacturer, model, failure_types, sum(part) AS attributed, unit_count,
       100 * sum(part) / unit_count AS per_100_units
FROM shares JOIN products USING (device_type, manufacturer, model)
GROUP BY device_type, manufacturer, model, failure_types, unit_count"""

_EM_ITERATION_CTES = ",\n".join(
    f"""rates_{step + 1} AS MATERIALIZED (
    SELECT device_type, manufacturer, model, sum(part) / any_value(unit_count) AS rate
    FROM (SELECT *, failed * units * rate / sum(units * rate) OVER (PARTITION BY building_id, device_type) AS part
          FROM stock JOIN failed_cells USING (building_id, device_type)
          JOIN rates_{step} USING (device_type, manufacturer, model))
    JOIN products USING (device_type, manufacturer, model) GROUP BY ALL)"""
    for step in range(10)
)

MODEL_FAILURE_RATES_FITTED = f"""WITH {_UNIT_COUNTS_CTE},
failed_cells AS MATERIALIZED (SELECT building_id, device_type, count(DISTINCT id) AS failed FROM failures GROUP BY ALL),
rates_0 AS (SELECT device_type, manufacturer, model, CAST(1 AS DOUBLE) AS rate FROM products),
{_EM_ITERATION_CTES}
SELECT products.*, 100 * coalesce(rate, 0) AS failure_rate FROM products LEFT
JOIN rates_10 USING (device_type, manufacturer, model)"""

FAILURE_TYPE_PARETO = f"""WITH {FAILURES_CTE}
SELECT *, CAST(row_number() OVER ranked AS INTEGER) AS rank,
       deficiency_count / sum(deficiency_count) OVER whole AS share,
       sum(deficiency_count) OVER ranked / sum(deficiency_count) OVER whole AS cumulative_share,
       5 * (sum(deficiency_count) OVER ranked - deficiency_count) < 4 * sum(deficiency_count) OVER whole AS is_vital
FROM (SELECT device_type, failure_types, count(DISTINCT id) AS deficiency_count
      FROM failures JOIN deficiency_stages ON deficiency_id = id GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW whole AS (PARTITION BY device_type),
       ranked AS (PARTITION BY device_type ORDER BY deficiency_count DESC, failure_types)"""

REPEAT_DEFICIENCIES = f"""WITH {FAILURES_CTE}
SELECT *, CAST(row_number() OVER spot AS INTEGER) AS occurrence, lag(id) OVER spot AS previous_id,
       {days_between("lag(raised_at) OVER spot", "raised_at")} AS days_since
FROM (SELECT building_id, device_type, device_description, id, min(last_updated_at) AS raised_at
      FROM failures WHERE device_description <> '' GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW spot AS (PARTITION BY building_id, device_type, device_description ORDER BY raised_at, id)
QUALIFY occurrence > 1"""

TIME_BETWEEN_FAILURES = f"""WITH {FAILURES_CTE},
failure_days AS (
    SELECT DISTINCT building_id, device_type, CAST(min(last_updated_at) AS DATE) AS failed_on
    FROM failures GROUP BY building_id, device_type, id),
gaps AS (
    SELECT *, CAST(failed_on - lag(failed_on)
        OVER (PARTITION BY building_id, device_type ORDER BY failed_on) AS INTEGER) AS gap
    FROM failure_days WHERE COLUMNS(*) IS NOT NULL)
SELECT device_type, count(DISTINCT building_id) AS building_count, count(*) AS gap_count, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days
FROM gaps WHERE gap IS NOT NULL GROUP BY device_type"""

DEFICIENCY_SPIKES = f"""WITH {FAILURES_CTE},
weekly AS (
    SELECT device_type, week_start, count(*) AS deficiency_count
    FROM (SELECT device_type, id, CAST(date_trunc('week', min(last_updated_at)) AS DATE) AS week_start FROM failures
          GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *, (SELECT coalesce(sum(e.deficiency_count), 0) FROM weekly e
               WHERE e.device_type = w.device_type AND w.week_start - e.week_start BETWEEN 7 AND 84) / 12 AS baseline
    FROM weekly w)
WHERE week_start >= (SELECT min(week_start) + 84
                     FROM weekly) AND deficiency_count >= 3 AND deficiency_count > 2 * baseline"""

CO_FAILING_TYPES = f"""WITH {FAILURES_CTE},
items AS MATERIALIZED (
    SELECT DISTINCT concat(building_id, ' ', date_trunc('month', last_updated_at)) AS basket, device_type AS item
    FROM failures
    WHERE building_id IS NOT NULL AND device_type IS NOT NULL AND last_updated_at IS NOT NULL),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY if_type, and_type) AS premise_count
    FROM (SELECT basket, item AS if_type, NULL AS and_type FROM items
          UNION ALL SELECT basket, a.item, b.item FROM items a JOIN items b USING (basket) WHERE a.item < b.item)),
conclusions AS (
    SELECT basket, item AS then_type, count(*) OVER (PARTITION BY item) AS then_count,
           (SELECT count(DISTINCT basket) FROM items) AS all_baskets
    FROM items)
SELECT if_type, and_type, then_type, count(*) AS basket_count, count(*) / premise_count AS confidence,
       confidence / (then_count / all_baskets) AS lift
FROM premises JOIN conclusions USING (basket) WHERE then_type <> if_type AND then_type IS DISTINCT FROM and_type
GROUP BY if_type, and_type, then_type, premise_count, then_count, all_baskets
HAVING count(*) >= 3 AND 1000 * count(*) >= all_baskets"""

OPEN_DEFICIENCY_AGING = f"""
SELECT tenant_id, count(*) AS open_count, count(*) FILTER (age <= 30) AS days_up_to_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_to_90,
       count(*) FILTER (age BETWEEN 91 AND 365) AS days_91_to_365,
       count(*) FILTER (age > 365) AS days_over_365, max(age) AS oldest_days
FROM (SELECT tenant_id, id, {days_between("min(last_updated_at)", RUN_DATE)} AS age
      FROM deficiencies WHERE tenant_id IS NOT NULL AND last_updated_at < {RUN_DATE} GROUP BY ALL
      HAVING NOT last({IS_CLOSED} ORDER BY last_updated_at, {IS_CLOSED}))
GROUP BY tenant_id"""

OPEN_BACKLOG_BY_MONTH = f"""WITH {_CUSTOMER_MONTHS_CTE},
month_ends AS (
    SELECT tenant_id, month, id, NOT last({IS_CLOSED} ORDER BY last_updated_at, {IS_CLOSED}) AS is_open
    FROM customer_months JOIN deficiencies USING (tenant_id) WHERE last_updated_at < month + INTERVAL 1 MONTH
    GROUP BY ALL),
compared AS (
    SELECT *, lag(is_open, 1, false) OVER (PARTITION BY tenant_id, id ORDER BY month) AS was_open FROM month_ends)
SELECT tenant_id, month, count(*) FILTER (is_open) AS open_count, count(*) FILTER (is_open AND NOT was_open) AS entered,
       count(*) FILTER (was_open AND NOT is_open) AS cleared
FROM customer_months LEFT JOIN compared USING (tenant_id, month) WHERE year(month) >= 2019 GROUP BY ALL"""

DEFICIENCY_RESOLUTION_TIMES = f"""
WITH known AS (FROM deficiencies WHERE tenant_id IS NOT NULL AND last_updated_at < {RUN_DATE}),
closings AS (SELECT tenant_id, id, min(last_updated_at) AS closed_at FROM known WHERE {IS_CLOSED} GROUP BY ALL),
measured AS (
    SELECT tenant_id, max({days_between("last_updated_at", "closed_at")}) AS took,
           bool_or(last_updated_at > closed_at AND NOT {IS_CLOSED}) AS reopened
    FROM known JOIN closings USING (tenant_id, id) GROUP BY tenant_id, id HAVING bool_or(last_updated_at < closed_at))
SELECT tenant_id, count(*) AS closed_count, avg(took) AS mean_days, median(took) AS median_days, max(took) AS max_days,
       count(*) FILTER (reopened) AS reopened_count
FROM measured GROUP BY tenant_id"""
