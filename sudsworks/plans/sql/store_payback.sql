-- needs: receipts
costs AS (
  SELECT store_id, sheet,
    CAST(coalesce(try_strptime(date_text, '%m/%d/%Y'), try_strptime(date_text, '%Y-%m-%d'), try_strptime(date_text, '%d-%b-%Y')) AS DATE) AS date,
    coalesce(TRY_CAST(replace(total_cost, ',', '') AS DECIMAL(18,2)), 0) AS cost
  FROM expense_sheets
),
stores AS (SELECT store_id FROM pos_receipts UNION SELECT store_id FROM expense_sheets),
months AS (SELECT DISTINCT store_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM receipts),
repaid AS (
  SELECT store_id, min(month) AS payback_month FROM months m
  WHERE (SELECT sum(gross_sales) FROM receipts x WHERE x.store_id = m.store_id AND x."timestamp" < m.month + INTERVAL 1 MONTH)
     >= (SELECT coalesce(sum(cost), 0) FROM costs c WHERE c.store_id = m.store_id AND (c.date IS NULL OR c.date < m.month + INTERVAL 1 MONTH))
  GROUP BY store_id
),
earned AS (SELECT store_id, sum(gross_sales) AS revenue FROM receipts GROUP BY store_id),
spent AS (SELECT store_id, sum(cost) AS cost, sum(cost) FILTER (sheet = 'capital_expenses') AS capital FROM costs GROUP BY store_id)
SELECT store_id, CAST(coalesce(capital, 0) AS DECIMAL(28,2)) AS capital_cost, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(cost, 0) AS DECIMAL(28,2)) AS total_cost, CAST(coalesce(revenue, 0) - coalesce(cost, 0) AS DECIMAL(28,2)) AS net, payback_month
FROM stores LEFT JOIN earned USING (store_id) LEFT JOIN spent USING (store_id) LEFT JOIN repaid USING (store_id)
