-- needs: receipts
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  sum(n_wash)::BIGINT AS n_wash, sum(n_dry)::BIGINT AS n_dry, sum(n_fold)::BIGINT AS n_fold,
  sum(n_detergent)::BIGINT AS n_detergent, sum(n_fabcon)::BIGINT AS n_fabcon, sum(n_bleach)::BIGINT AS n_bleach,
  count(*) FILTER (WHERE is_titan)::BIGINT AS titan_receipts,
  count(*) FILTER (WHERE is_full_load)::BIGINT AS full_load_receipts, count(*)::BIGINT AS n_receipts
FROM receipts GROUP BY 1
