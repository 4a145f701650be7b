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
)
SELECT month, previous_month, customer_name FROM lost
