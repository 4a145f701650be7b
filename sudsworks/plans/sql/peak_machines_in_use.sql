-- needs:
runs AS (
  SELECT *, regexp_matches(machine_code, '^T?W') AS washer FROM (SELECT * FROM machine_cycles QUALIFY row_number() OVER (PARTITION BY cycle_id) = 1)
  WHERE ended_at > started_at AND regexp_matches(machine_code, '^T?[WD]')
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', started_at), date_trunc('hour', ended_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start FROM runs
),
-- the count can only be at its peak when a run begins, or when the hour does
moments AS (SELECT DISTINCT store_id, hour_start, greatest(started_at, hour_start) AS at FROM hours),
counts AS (
  SELECT m.store_id, m.hour_start, m.at, count(DISTINCT machine_code) FILTER (washer) AS washers, count(DISTINCT machine_code) FILTER (NOT washer) AS dryers
  FROM moments m JOIN hours h ON h.store_id = m.store_id AND h.hour_start = m.hour_start AND h.started_at <= m.at AND h.ended_at > m.at GROUP BY ALL
),
shops AS (SELECT store_id, count(DISTINCT machine_code) FILTER (washer) AS n_washers, count(DISTINCT machine_code) FILTER (NOT washer) AS n_dryers FROM runs GROUP BY ALL)
SELECT store_id, hour_start, max(washers) AS peak_washers, max(dryers) AS peak_dryers, n_washers, n_dryers FROM counts JOIN shops USING (store_id) GROUP BY ALL
