-- needs: expenses
SELECT category, sum(total_cost)::DECIMAL(28,2) AS total_cost FROM page_expenses GROUP BY 1
