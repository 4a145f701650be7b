-- needs: receipts,customers
SELECT date_diff('day', DATE '2025-01-18', (SELECT max(CAST("timestamp" AS DATE)) FROM receipts))::INTEGER AS days_open,
  (SELECT count(*) FROM customers)::BIGINT AS n_customers, (SELECT count(*) FROM receipts)::BIGINT AS n_receipts
