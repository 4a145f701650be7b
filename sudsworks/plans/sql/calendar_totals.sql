-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DECIMAL(28,2) AS revenue, sum(n_fold)::BIGINT AS loads
  FROM receipts GROUP BY 1
)
SELECT day, strftime(day, '%Y-%m-%d') AS day_label, revenue, loads,
  min(revenue) OVER () AS min_revenue, max(revenue) OVER () AS max_revenue,
  min(loads) OVER () AS min_loads, max(loads) OVER () AS max_loads
FROM daily
