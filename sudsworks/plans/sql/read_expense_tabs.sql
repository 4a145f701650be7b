-- needs: 
SELECT store_id, sheet, line_no, date_text, item, note, category, subcategory, quantity, unit, total_cost
FROM expense_sheets
