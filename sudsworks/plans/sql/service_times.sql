-- needs: receipts
runs AS (
  SELECT receipt_number, min(started_at) AS a, max(ended_at) AS b FROM (SELECT DISTINCT * FROM machine_cycles)
  WHERE ended_at > started_at AND receipt_number IS NOT NULL GROUP BY receipt_number
),
served AS (
  SELECT store_id, CAST(hour("timestamp") AS INTEGER) AS hour,
    greatest(date_diff('microsecond', "timestamp", a), 0) / 6e7 AS wait, greatest(date_diff('microsecond', "timestamp", b), 0) / 6e7 AS duration
  FROM receipts JOIN runs ON receipt_id = receipt_number
)
SELECT store_id, hour, count(*) AS n_receipts, median(wait) AS median_wait, max(wait) AS longest_wait, median(duration) AS median_duration
FROM served GROUP BY ALL
