-- needs: receipts,expenses
rev AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, sum(gross_sales)::DECIMAL(28,2) AS revenue FROM receipts GROUP BY 1
), cost AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(total_cost)::DECIMAL(28,2) AS total_cost
  FROM ledger WHERE date IS NOT NULL GROUP BY 1
)
SELECT month, revenue, total_cost, (-total_cost)::DECIMAL(28,2) AS total_cost_neg,
  (revenue - total_cost)::DECIMAL(28,2) AS net_gross_amt,
  (revenue - total_cost)::DOUBLE / nullif(total_cost::DOUBLE, 0) AS net_gross_pct
FROM rev JOIN cost USING (month) ORDER BY month
