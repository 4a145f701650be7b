-- needs: receipts
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, store_id,
  count(DISTINCT CAST("timestamp" AS DATE)) AS trading_days,
  CAST(sum(gross_sales) AS DOUBLE) / count(DISTINCT CAST("timestamp" AS DATE)) AS revenue_per_day,
  count(*) FILTER (is_full_load AND is_titan) / nullif(CAST(count(*) FILTER (is_full_load) AS DOUBLE), 0) AS titan_share,
  count(*) FILTER (customer_name IS NULL) / CAST(count(*) AS DOUBLE) AS walk_in_share
FROM receipts GROUP BY ALL ORDER BY 1, 2
