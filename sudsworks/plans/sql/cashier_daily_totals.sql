-- needs: receipts
SELECT store_id, CAST("timestamp" AS DATE) AS day, cashier_name,
  count(*)::BIGINT AS n_receipts,
  coalesce(sum(total_collected) FILTER (WHERE payment_type = 'Cash'), 0)::DECIMAL(28,2) AS cash,
  coalesce(sum(total_collected) FILTER (WHERE payment_type = 'Card'), 0)::DECIMAL(28,2) AS card,
  coalesce(sum(total_collected) FILTER (WHERE payment_type = 'Gcash'), 0)::DECIMAL(28,2) AS gcash,
  coalesce(sum(total_collected) FILTER (WHERE payment_type IS NULL), 0)::DECIMAL(28,2) AS other
FROM receipts GROUP BY 1, 2, 3
