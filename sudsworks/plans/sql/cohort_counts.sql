-- needs: receipts
named AS (
  SELECT customer_name, CAST(date_trunc('month', "timestamp") AS DATE) AS order_period
  FROM receipts WHERE customer_name IS NOT NULL
), tagged AS (
  SELECT *, min(order_period) OVER (PARTITION BY customer_name) AS cohort_period FROM named
), counts AS (
  SELECT cohort_period,
    (12 * (year(order_period) - year(cohort_period)) + month(order_period) - month(cohort_period))::INTEGER AS cohort_index,
    count(DISTINCT customer_name)::BIGINT AS n_customers
  FROM tagged GROUP BY 1, 2
)
SELECT * FROM counts ORDER BY 1, 2
