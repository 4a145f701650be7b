-- needs: receipts
act AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, customer_name, count(*) AS n FROM receipts GROUP BY 1, 2
), tagged AS (
  SELECT *, min(month) OVER (PARTITION BY customer_name) AS first_month FROM act
)
SELECT month,
  count(*) FILTER (WHERE customer_name IS NOT NULL AND month = first_month)::BIGINT AS new_customers,
  count(*) FILTER (WHERE customer_name IS NOT NULL AND month > first_month)::BIGINT AS returning_customers,
  coalesce(sum(n) FILTER (WHERE customer_name IS NULL), 0)::BIGINT AS walk_in_receipts
FROM tagged GROUP BY 1 ORDER BY 1
