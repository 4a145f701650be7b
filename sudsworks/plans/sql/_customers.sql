-- clean customers: the latest snapshot row per id, names title-cased
latest_customers AS (
  SELECT * FROM customer_exports
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY export_file DESC) = 1
),
customers AS (
  SELECT
    CAST(customer_id AS VARCHAR) AS customer_id,
    CASE WHEN customer_name IS NULL THEN NULL ELSE list_aggr(list_transform(string_split(lower(customer_name), ''),
      lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(customer_name), '')[i - 1], '^[\p{L}\p{M}]$')
                 THEN upper(ch) ELSE ch END), 'string_agg', '') END AS customer_name,
    email, phone, address
  FROM latest_customers
)
