-- needs: receipts,customers
per AS (
  SELECT customer_name, sum(gross_sales)::DECIMAL(28,2) AS total_spent, sum(discounts)::DECIMAL(28,2) AS total_discount,
    sum(n_fold)::BIGINT AS total_loads, count(*)::BIGINT AS n_transactions, min("timestamp") AS first_visit,
    max("timestamp") AS last_visit,
    list(DISTINCT CAST("timestamp" AS DATE) ORDER BY CAST("timestamp" AS DATE)) AS visits
  FROM receipts WHERE customer_name IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, c.customer_name, c.phone, c.address, p.total_spent, p.total_discount, p.total_loads,
  p.n_transactions, p.last_visit, p.visits, date_sub('day', p.first_visit, p.last_visit)::BIGINT AS tenure,
  (p.total_spent - p.total_discount)::DECIMAL(28,2) AS lifetime_value,
  (10 - (p.total_loads % 10 + 10) % 10)::INTEGER AS loads_until_promo
FROM customers c JOIN per p ON p.customer_name = c.customer_name
