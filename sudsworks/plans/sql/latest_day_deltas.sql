-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales)::DOUBLE AS revenue, sum(n_fold)::DOUBLE AS loads
  FROM receipts GROUP BY 1
), m AS (SELECT avg(revenue) AS mr, avg(loads) AS ml, max(day) AS last FROM daily)
SELECT (d.revenue - m.mr) / nullif(m.mr, 0) AS revenue_delta, (d.loads - m.ml) / nullif(m.ml, 0) AS loads_delta
FROM daily d JOIN m ON d.day = m.last
