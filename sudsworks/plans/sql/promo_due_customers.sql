-- needs: receipts
per AS (
  SELECT customer_name, sum(n_fold)::BIGINT AS total_loads, count(*)::BIGINT AS n_transactions, max("timestamp") AS last_visit
  FROM receipts GROUP BY 1
)
SELECT customer_name, total_loads, n_transactions, last_visit FROM per
WHERE customer_name IS NOT NULL AND 10 - (total_loads % 10 + 10) % 10 = 1
