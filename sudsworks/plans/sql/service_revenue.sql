-- needs: receipts
pieces AS (
  SELECT receipt_id, "timestamp", is_titan, gross_sales, trim(unnest(string_split(string_split(description, ' | NOTE:')[1], ',')), ' ') AS piece FROM receipts
),
labelled AS (
  SELECT receipt_id, "timestamp", CASE WHEN gross_sales < 0 THEN -1 ELSE 1 END * CAST(regexp_extract(piece, '^(\d+) x ', 1) AS BIGINT) AS quantity,
    is_titan, regexp_extract(piece, '^\d+ x (.+)$', 1) AS label, row_number() OVER () AS line
  FROM pieces WHERE regexp_matches(piece, '^\d+ x .+$')
),
named AS (
  SELECT *, CASE label WHEN 'Wash' THEN 'Regular Wash' WHEN 'Dry' THEN 'Regular Dry' WHEN 'Ariel Liquid Detergent' THEN 'Ariel Detergent'
    WHEN 'Downy Fabcon' THEN 'Downey Fabcon' WHEN 'Extra Dry' THEN CASE WHEN is_titan THEN 'Extra TITAN Dry' ELSE 'Extra Regular Dry' END ELSE label END AS service
  FROM labelled
),
priced AS (
  SELECT n."timestamp", n.service, n.quantity, c.cost FROM named n
  JOIN catalog_items c ON c.name = n.service AND c.created_at <= n."timestamp" AND (c.deleted_at IS NULL OR c.deleted_at > n."timestamp")
  QUALIFY row_number() OVER (PARTITION BY n.line ORDER BY c.created_at DESC, c.id DESC) = 1
),
items AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, service, CAST(sum(quantity) AS BIGINT) AS quantity, sum(quantity * cost) AS revenue
  FROM priced GROUP BY ALL
),
explained AS (SELECT month, sum(revenue) AS revenue FROM items GROUP BY month),
gross AS (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, sum(gross_sales) AS gross FROM receipts GROUP BY ALL)
SELECT month, service, quantity, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM items
UNION ALL
SELECT month, 'Unexplained', 0, CAST(gross - coalesce(revenue, 0) AS DECIMAL(28,2)) FROM gross LEFT JOIN explained USING (month)
