-- needs: receipts
active AS (
  SELECT DISTINCT CAST(date_trunc('month', "timestamp") AS DATE) AS month, customer_name FROM receipts
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM active)
), lost AS (
  SELECT m.month, m.previous_month, a.customer_name
  FROM months m JOIN active a ON a.month = m.previous_month
  WHERE m.previous_month IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM active b WHERE b.month = m.month AND b.customer_name IS NOT DISTINCT FROM a.customer_name)
), sizes AS (SELECT month, count(*) AS n FROM active GROUP BY 1)
SELECT m.month, coalesce(l.n, 0)::BIGINT AS lost_customers, s.n::BIGINT AS active_customers,
  coalesce(l.n, 0)::DOUBLE / p.n AS churn_rate, 1 - coalesce(l.n, 0)::DOUBLE / p.n AS retention_rate
FROM months m JOIN sizes s ON s.month = m.month JOIN sizes p ON p.month = m.previous_month
LEFT JOIN (SELECT month, count(*) AS n FROM lost GROUP BY 1) l ON l.month = m.month
ORDER BY 1
