-- needs: receipts
SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
  sum(gross_sales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS n_receipts
FROM receipts GROUP BY 1 ORDER BY 1
