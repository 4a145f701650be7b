-- needs: receipts
f AS (SELECT * FROM receipts WHERE "timestamp" >= TIMESTAMP '2025-01-18 00:00:00')
SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DECIMAL(28,2) AS total_gross,
  (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_customers,
  list(DISTINCT customer_name ORDER BY customer_name NULLS FIRST) AS customers,
  count(*) FILTER (WHERE is_full_load)::BIGINT AS full_loads, count(*) FILTER (WHERE is_titan)::BIGINT AS titan_runs,
  date_diff('second', min("timestamp"), max("timestamp"))::BIGINT AS hours_with_customer,
  sum(n_detergent)::BIGINT AS n_detergent, sum(n_fabcon)::BIGINT AS n_fabcon, sum(n_bleach)::BIGINT AS n_bleach,
  list("timestamp" ORDER BY "timestamp" DESC, receipt_id) AS visits,
  list(receipt_id ORDER BY "timestamp" DESC, receipt_id) AS receipts,
  round_even(1000 * (count(*) FILTER (WHERE is_titan))::DOUBLE / nullif(count(*) FILTER (WHERE is_full_load), 0), 0) / 1000 AS titan_usage
FROM f GROUP BY 1 ORDER BY 1 DESC
