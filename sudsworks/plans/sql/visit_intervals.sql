-- needs: receipts
days AS (
  SELECT DISTINCT customer_name, CAST("timestamp" AS DATE) AS day FROM receipts WHERE customer_name IS NOT NULL
), gaps AS (
  SELECT customer_name, day, date_diff('day', lag(day) OVER (PARTITION BY customer_name ORDER BY day), day) AS gap
  FROM days
)
SELECT customer_name, count(*)::BIGINT AS visit_days, avg(gap::DOUBLE) AS mean_gap_days,
  median(gap::DOUBLE) AS median_gap_days, max(gap)::INTEGER AS max_gap_days, max(day) AS last_visit_day
FROM gaps GROUP BY 1
