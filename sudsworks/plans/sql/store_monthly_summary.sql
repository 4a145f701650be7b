-- needs: receipts
SELECT store_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  sum(gross_sales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS n_receipts,
  (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_customers,
  count(*) FILTER (WHERE is_full_load)::BIGINT AS full_loads, sum(discounts)::DECIMAL(28,2) AS discounts
FROM receipts GROUP BY 1, 2
