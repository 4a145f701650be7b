-- ledger lines typed leniently; null-item lines are kept here and dropped by the page view
ledger AS (
  SELECT
    CAST(coalesce(try_strptime(date_text, '%m/%d/%Y'), try_strptime(date_text, '%Y-%m-%d'),
                  try_strptime(date_text, '%d-%b-%Y')) AS DATE) AS date,
    item AS item_name, note, category, subcategory,
    coalesce(TRY_CAST(quantity AS INTEGER), 1) AS quantity, unit,
    coalesce(TRY_CAST(replace(total_cost, ',', '') AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS total_cost,
    store_id
  FROM expense_sheets
),
page_expenses AS (
  SELECT * FROM ledger WHERE item_name IS NOT NULL
)
