-- needs:
SELECT store_id, sheet, line_no, 'date_text' AS column_name, date_text AS value FROM expense_sheets
WHERE date_text IS NOT NULL AND NOT (regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL)
UNION ALL
SELECT store_id, sheet, line_no, 'quantity', quantity FROM expense_sheets WHERE NOT regexp_full_match(quantity, '[+-]?\d+')
UNION ALL
SELECT store_id, sheet, line_no, 'total_cost', total_cost FROM expense_sheets WHERE NOT regexp_full_match(total_cost, '[+-]?(\d+(\.\d*)?|\.\d+)')
