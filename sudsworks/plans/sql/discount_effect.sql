-- needs: receipts
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  coalesce(discounts > 0, false) AS discounted, count(*)::BIGINT AS n_receipts,
  sum(gross_sales)::DECIMAL(28,2) AS revenue, sum(discounts)::DECIMAL(28,2) AS total_discount,
  avg(gross_sales::DOUBLE) AS mean_gross
FROM receipts GROUP BY 1, 2
