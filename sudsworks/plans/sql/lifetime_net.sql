-- needs: receipts,expenses
a AS (SELECT coalesce(sum(gross_sales), 0)::DECIMAL(28,2) AS total_revenue FROM receipts),
b AS (SELECT coalesce(sum(total_cost), 0)::DECIMAL(28,2) AS total_cost FROM ledger)
SELECT total_revenue, total_cost, (total_revenue - total_cost)::DECIMAL(28,2) AS net FROM a, b
