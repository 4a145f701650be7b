-- needs: receipts
per AS (
  SELECT customer_name, count(*) AS n FROM receipts WHERE gross_sales > 100 GROUP BY 1
)
SELECT count(*) FILTER (WHERE n >= 2)::BIGINT AS n_returning FROM per
