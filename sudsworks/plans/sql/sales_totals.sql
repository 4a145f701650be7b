-- needs: receipts
SELECT coalesce(sum(gross_sales), 0)::DECIMAL(28,2) AS total_revenue,
  coalesce(sum(n_fold), 0)::BIGINT AS total_loads FROM receipts
