-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DECIMAL(28,2) AS total_gross,
    count(*) FILTER (WHERE is_full_load)::BIGINT AS full_loads
  FROM receipts WHERE "timestamp" >= TIMESTAMP '2025-01-18 00:00:00' GROUP BY 1
)
SELECT day, full_loads, avg(full_loads::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 30 FOLLOWING) AS moving_mean
FROM daily
