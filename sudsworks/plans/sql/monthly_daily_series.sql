-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DECIMAL(28,2) AS revenue FROM receipts GROUP BY 1
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, list({'day': day, 'revenue': revenue} ORDER BY day) AS daily
FROM daily GROUP BY 1 ORDER BY 1
