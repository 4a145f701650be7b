-- needs: customers
SELECT (count(DISTINCT customer_name) + coalesce(max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
  AS n_customers FROM customers
