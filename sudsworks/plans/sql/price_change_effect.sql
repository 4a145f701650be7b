-- needs: receipts
usual AS (
  SELECT store_id, CAST(sum(gross_sales) AS DOUBLE) / count(*) AS b FROM receipts WHERE "timestamp" < DATE '2026-03-01' GROUP BY store_id
),
months AS (
  SELECT store_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS n, CAST(sum(gross_sales) AS DOUBLE) / count(*) AS r,
    CAST(sum(n_wash) AS DOUBLE) AS w, CAST(sum(n_dry) AS DOUBLE) AS d, CAST(sum(n_fold) AS DOUBLE) AS f,
    CAST(count(*) FILTER (is_full_load) AS DOUBLE) AS full_loads, count(*) FILTER (is_full_load AND is_titan) AS titan
  FROM receipts GROUP BY ALL
)
SELECT store_id, month, CAST(date_diff('month', DATE '2026-03-01', month) AS INTEGER) AS months_from_change, n AS n_receipts,
  r AS revenue_per_receipt, r / nullif(b, 0) - 1 AS change,
  w / nullif(w + d + f, 0) AS wash_share, d / nullif(w + d + f, 0) AS dry_share, f / nullif(w + d + f, 0) AS fold_share,
  full_loads / n AS full_load_share, titan / nullif(full_loads, 0) AS titan_share
FROM months LEFT JOIN usual USING (store_id)
