-- needs: receipts
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  coalesce(sum(gross_sales::DOUBLE), 0)::DOUBLE AS value
FROM receipts GROUP BY 1 ORDER BY 1
