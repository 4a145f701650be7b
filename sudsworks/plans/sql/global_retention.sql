-- needs: receipts,customers
ret AS (
  SELECT count(*) FILTER (WHERE n >= 2) AS r FROM (SELECT customer_name, count(*) AS n FROM receipts WHERE gross_sales > 100 GROUP BY 1)
), cnt AS (
  SELECT count(DISTINCT customer_name) + coalesce(max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END), 0) AS c FROM customers
)
SELECT r::DOUBLE / nullif(c, 0) AS retention_rate, 1 - r::DOUBLE / nullif(c, 0) AS churn_rate FROM ret, cnt
