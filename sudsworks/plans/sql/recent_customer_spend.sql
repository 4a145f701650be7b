-- needs: receipts
days AS (
  SELECT customer_name, CAST("timestamp" AS DATE) AS visit_day, CAST(sum(gross_sales) AS DECIMAL(28,2)) AS day_spend
  FROM receipts WHERE customer_name IS NOT NULL GROUP BY ALL
)
SELECT d.customer_name, d.visit_day, d.day_spend, CAST(coalesce(sum(b.day_spend), 0) AS DECIMAL(28,2)) AS recent_spend, count(b.visit_day) AS recent_visits
FROM days d LEFT JOIN days b ON b.customer_name = d.customer_name AND b.visit_day BETWEEN d.visit_day - 90 AND d.visit_day - 1 GROUP BY ALL
