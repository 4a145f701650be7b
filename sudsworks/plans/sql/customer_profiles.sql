-- needs: receipts
per AS (
  SELECT customer_name, sum(gross_sales)::DECIMAL(28,2) AS total_spent, avg(gross_sales::DOUBLE) AS mean_transaction_value,
    sum(discounts)::DECIMAL(28,2) AS total_discount, sum(n_fold)::BIGINT AS total_loads, count(*)::BIGINT AS n_transactions,
    min("timestamp") AS first_visit, max("timestamp") AS last_visit,
    list(DISTINCT CAST("timestamp" AS DATE) ORDER BY CAST("timestamp" AS DATE)) AS visits
  FROM receipts GROUP BY 1
)
SELECT customer_name, total_spent, mean_transaction_value, total_discount, total_loads, n_transactions,
  first_visit, last_visit, visits, date_sub('day', first_visit, last_visit)::BIGINT AS tenure,
  (total_spent - total_discount)::DECIMAL(28,2) AS lifetime_value,
  (10 - (total_loads % 10 + 10) % 10)::INTEGER AS loads_until_promo
FROM per
