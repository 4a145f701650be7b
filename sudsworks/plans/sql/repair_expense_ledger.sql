-- needs:
mended AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(date_text), '\d{4}-\d{2}-\d{2}') THEN coalesce(strftime(try_strptime(trim(date_text), '%Y-%m-%d'), '%-m/%-d/%Y'), '')
         WHEN regexp_full_match(trim(date_text), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN coalesce(strftime(try_strptime(trim(date_text), '%d-%b-%Y'), '%-m/%-d/%Y'), '')
         ELSE trim(date_text) END AS date_text,
    trim(quantity) AS quantity, replace(trim(total_cost), ',', '') AS total_cost)
  FROM expense_sheets
)
SELECT store_id, sheet, line_no, date_text, item, note, category, subcategory, quantity, unit, total_cost FROM mended
WHERE (date_text IS NULL OR (regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL))
  AND (quantity IS NULL OR regexp_full_match(quantity, '[+-]?\d+'))
  AND (total_cost IS NULL OR regexp_full_match(total_cost, '[+-]?(\d+(\.\d*)?|\.\d+)'))
