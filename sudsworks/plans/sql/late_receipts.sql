-- needs: 
firsts AS (
  SELECT receipt_number, store_id, date_text, exported_at, export_file FROM pos_receipts
  QUALIFY row_number() OVER (PARTITION BY receipt_number ORDER BY exported_at, export_file) = 1
), typed AS (
  SELECT *, strptime(date_text, '%m/%d/%y %I:%M %p') AS t0 FROM firsts
), lagged AS (
  SELECT receipt_number, store_id,
    CAST(CASE WHEN year(t0) < 1970 THEN t0 + INTERVAL 100 YEAR ELSE t0 END AS TIMESTAMP) AS sale_time,
    exported_at AS first_exported_at, export_file AS first_file
  FROM typed
)
SELECT *, date_sub('day', sale_time, first_exported_at)::BIGINT AS lag_days FROM lagged
WHERE date_sub('day', sale_time, first_exported_at) > 35
