-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales) AS revenue, sum(n_fold) AS loads FROM receipts GROUP BY 1
)
SELECT avg(revenue::DOUBLE) AS avg_daily_revenue, avg(loads::DOUBLE) AS avg_daily_loads FROM daily
