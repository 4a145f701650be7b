-- needs: receipts
per AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, payment_type, count(*)::BIGINT AS n_receipts,
    sum(gross_sales)::DECIMAL(28,2) AS revenue
  FROM receipts GROUP BY 1, 2
)
SELECT month, payment_type, n_receipts, revenue,
  n_receipts::DOUBLE / sum(n_receipts) OVER (PARTITION BY month) AS share
FROM per
