-- needs: receipts
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_customers
FROM receipts GROUP BY 1 ORDER BY 1
