-- needs: receipts
named AS (
  SELECT receipt_id, customer_name, CAST(date_trunc('month', "timestamp") AS DATE) AS order_period
  FROM receipts WHERE customer_name IS NOT NULL
), tagged AS (
  SELECT *, min(order_period) OVER (PARTITION BY customer_name) AS cohort_period FROM named
)
SELECT receipt_id, customer_name, order_period, cohort_period,
  (12 * (year(order_period) - year(cohort_period)) + month(order_period) - month(cohort_period))::INTEGER AS cohort_index
FROM tagged
