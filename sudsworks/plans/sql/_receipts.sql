-- clean receipts: live lines, the latest export per receipt, typed, with item counts and flags
kept AS (
  SELECT * FROM pos_receipts
  WHERE status IS NOT NULL AND status <> 'Cancelled'
  QUALIFY row_number() OVER (PARTITION BY receipt_number ORDER BY export_file DESC) = 1
),
parsed AS (
  SELECT *, strptime(date_text, '%m/%d/%y %I:%M %p') AS t0 FROM kept
),
r AS (
  SELECT
    CAST(CASE WHEN year(t0) < 1970 THEN t0 + INTERVAL 100 YEAR ELSE t0 END AS TIMESTAMP) AS "timestamp",
    receipt_number AS receipt_id, receipt_type,
    CAST(gross_sales AS DECIMAL(18,2)) AS gross_sales,
    CAST(discounts AS DECIMAL(18,2)) AS discounts,
    CAST(total_collected AS DECIMAL(18,2)) AS total_collected,
    payment_type, description, cashier_name, customer_name, status, store_id,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x (?:TITAN Wash|Wash)', 1), '') AS INTEGER), 0) AS n_wash,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x (?:TITAN Dry|Dry)', 1), '') AS INTEGER), 0) AS n_dry,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x Fold', 1), '') AS INTEGER), 0) AS n_fold,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x Ariel Liquid Detergent', 1), '') AS INTEGER), 0) AS n_detergent,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x Downy Fabcon', 1), '') AS INTEGER), 0) AS n_fabcon,
    coalesce(TRY_CAST(nullif(regexp_extract(description, '(\d) x Zonrox Colorsafe Bleach', 1), '') AS INTEGER), 0) AS n_bleach,
    contains(description, 'TITAN') AS is_titan
  FROM parsed
),
receipts AS (
  SELECT *,
    (n_wash > 0 AND n_dry > 0 AND n_fold > 0 AND n_detergent > 0 AND n_fabcon > 0) AS is_full_load,
    (n_bleach > 0 OR n_detergent > 1 OR n_fabcon > 1) AS has_extra
  FROM r
)
