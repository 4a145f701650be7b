-- needs:
states AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id,
    CASE WHEN customer_name IS NULL THEN NULL ELSE list_aggr(list_transform(string_split(lower(customer_name), ''),
      lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(customer_name), '')[i - 1], '^[\p{L}\p{M}]$')
                 THEN upper(ch) ELSE ch END), 'string_agg', '') END AS customer_name,
    email, phone, address, export_file
  FROM customer_exports
  QUALIFY row_number() OVER (PARTITION BY customer_id, export_file ORDER BY customer_exports.customer_name NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, address NULLS FIRST) = 1
), compared AS (
  SELECT *, lag((customer_name, email, phone, address)) OVER w AS before, row_number() OVER w AS n FROM states
  WINDOW w AS (PARTITION BY customer_id ORDER BY export_file)
), versions AS (
  SELECT * FROM compared WHERE n = 1 OR (customer_name, email, phone, address) IS DISTINCT FROM before
)
SELECT customer_id, customer_name, email, phone, address, export_file AS first_file,
  lead(export_file) OVER (PARTITION BY customer_id ORDER BY export_file) AS replaced_by
FROM versions
