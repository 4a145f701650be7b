-- needs:
runs AS (
  SELECT *, CAST(started_at AS DATE) AS day FROM (SELECT * FROM machine_cycles QUALIFY row_number() OVER (PARTITION BY cycle_id) = 1) WHERE ended_at > started_at
),
-- a run opens a new stretch of busy time unless an earlier run of the same machine and day reaches it
stretches AS (
  SELECT *, coalesce(started_at > max(ended_at) OVER (PARTITION BY store_id, machine_code, day ORDER BY started_at, cycle_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM runs
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY store_id, machine_code, day ORDER BY started_at, cycle_id ROWS UNBOUNDED PRECEDING) AS stretch FROM stretches
),
busy AS (
  SELECT store_id, machine_code, day, count(*) AS n, date_diff('microsecond', min(started_at), max(ended_at)) / 3.6e9 AS hours
  FROM numbered GROUP BY store_id, machine_code, day, stretch
),
shop_days AS (SELECT store_id, day, date_diff('microsecond', min(started_at), max(ended_at)) / 3.6e9 AS hours FROM runs GROUP BY ALL),
shops AS (SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(hours) AS shop_hours FROM shop_days GROUP BY ALL),
machines AS (
  SELECT store_id, machine_code, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS n_cycles, sum(hours) AS busy_hours FROM busy GROUP BY ALL
)
SELECT store_id, machine_code, month, n_cycles, busy_hours, shop_hours, busy_hours / shop_hours AS utilization FROM machines JOIN shops USING (store_id, month)
