-- needs: receipts
chosen AS (SELECT * FROM receipts WHERE "timestamp" >= DATE '2025-01-18'),
totals AS (
  SELECT store_id, sum(gross_sales) AS g, sum(n_fold) AS f, count(*) AS n, count(DISTINCT CAST("timestamp" AS DATE)) AS d
  FROM chosen GROUP BY store_id
  UNION ALL
  SELECT NULL, sum(gross_sales), sum(n_fold), count(*), count(DISTINCT CAST("timestamp" AS DATE)) FROM chosen
)
SELECT store_id, CAST(coalesce(g, 0) AS DECIMAL(28,2)) AS total_revenue, CAST(coalesce(f, 0) AS BIGINT) AS total_loads,
  n AS n_receipts, d AS trading_days,
  CAST(g AS DOUBLE) / nullif(d, 0) AS avg_daily_revenue, CAST(f AS DOUBLE) / nullif(d, 0) AS avg_daily_loads
FROM totals
