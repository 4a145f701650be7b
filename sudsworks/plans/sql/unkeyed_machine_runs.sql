-- needs: receipts
runs AS (SELECT * FROM machine_cycles QUALIFY row_number() OVER (PARTITION BY cycle_id) = 1),
sales AS (SELECT store_id, "timestamp" AS sale_time, max(receipt_id) AS receipt_id FROM receipts WHERE receipt_type = 'Sale' GROUP BY ALL),
matched AS (
  SELECT r.*, s.sale_time, s.receipt_id, date_diff('microsecond', s.sale_time, r.started_at) / 6e7 AS gap
  FROM runs r ASOF LEFT JOIN sales s ON r.store_id = s.store_id AND r.started_at >= s.sale_time
  WHERE r.receipt_number IS NULL
)
SELECT cycle_id, store_id, machine_code, started_at, CASE WHEN gap <= 60 THEN receipt_id END AS receipt_id,
  CASE WHEN gap <= 60 THEN sale_time END AS sale_time, CASE WHEN gap <= 60 THEN gap END AS gap_minutes
FROM matched
