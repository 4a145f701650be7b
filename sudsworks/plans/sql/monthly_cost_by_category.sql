-- needs: expenses
SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
  sum(total_cost)::DECIMAL(28,2) AS total_cost FROM page_expenses WHERE date >= DATE '2025-01-01' GROUP BY 1, 2
