-- needs:
lines AS (
  SELECT *, CASE WHEN status IS NULL OR status = 'Cancelled' THEN 0 ELSE CAST(gross_sales AS DECIMAL(18,2)) END AS amount,
    strptime(date_text, '%m/%d/%y %I:%M %p') AS t0
  FROM pos_receipts
), latest AS (
  SELECT receipt_number, store_id, status, amount,
    CAST(date_trunc('month', CASE WHEN year(t0) < 1970 THEN t0 + INTERVAL 100 YEAR ELSE t0 END) AS DATE) AS month
  FROM lines QUALIFY row_number() OVER (PARTITION BY receipt_number ORDER BY export_file DESC) = 1
), closing AS (
  SELECT l.receipt_number, l.amount AS reported FROM lines l JOIN latest n ON l.receipt_number IS NOT DISTINCT FROM n.receipt_number
  WHERE l.exported_at < n.month + INTERVAL 1 MONTH + INTERVAL 5 DAY
  QUALIFY row_number() OVER (PARTITION BY l.receipt_number ORDER BY l.export_file DESC) = 1
)
SELECT store_id, month,
  CAST(coalesce(sum(reported), 0) AS DECIMAL(28,2)) AS reported,
  CAST(coalesce(sum(amount) FILTER (reported IS NULL), 0) AS DECIMAL(28,2)) AS late,
  CAST(coalesce(sum(-reported) FILTER (status = 'Cancelled'), 0) AS DECIMAL(28,2)) AS cancelled,
  CAST(coalesce(sum(amount - reported) FILTER (status IS DISTINCT FROM 'Cancelled'), 0) AS DECIMAL(28,2)) AS corrected,
  CAST(sum(amount) AS DECIMAL(28,2)) AS current
FROM latest n LEFT JOIN closing c ON n.receipt_number IS NOT DISTINCT FROM c.receipt_number
GROUP BY ALL
