-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DECIMAL(28,2) AS revenue, sum(n_fold)::BIGINT AS loads
  FROM receipts GROUP BY 1
)
SELECT day, revenue, loads FROM daily WHERE day = (SELECT max(day) FROM daily)
