-- needs: expenses
lm AS (SELECT max(CAST(date_trunc('month', date) AS DATE)) AS m FROM page_expenses)
SELECT (SELECT sum(total_cost) FROM page_expenses)::DECIMAL(28,2) AS total_cost, lm.m AS latest_month,
  strftime(lm.m, '%B') AS latest_month_name,
  CASE WHEN lm.m IS NULL THEN NULL ELSE coalesce((SELECT sum(total_cost) FROM page_expenses
    WHERE CAST(date_trunc('month', date) AS DATE) = lm.m), 0) END::DECIMAL(28,2) AS latest_month_cost
FROM lm
