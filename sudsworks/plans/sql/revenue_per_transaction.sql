-- needs: receipts
per AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*)::BIGINT AS n_transactions,
    sum(gross_sales)::DECIMAL(28,2) AS revenue,
    (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_customers
  FROM receipts GROUP BY 1
)
SELECT month, n_transactions, revenue, n_customers, revenue::DOUBLE / n_transactions AS revenue_per_transaction,
  revenue::DOUBLE / n_customers AS revenue_per_customer
FROM per
