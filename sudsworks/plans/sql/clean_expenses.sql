-- needs: expenses
SELECT date, item_name, note, category, subcategory, quantity, unit, total_cost, store_id
FROM page_expenses ORDER BY date DESC NULLS FIRST
