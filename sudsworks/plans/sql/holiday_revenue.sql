-- needs: receipts
daily AS (
  SELECT CAST("timestamp" AS DATE) AS day, sum(gross_sales) AS revenue FROM receipts GROUP BY 1
), typed AS (
  SELECT CASE WHEN day IN (SELECT holiday_date FROM holiday_calendar) THEN 'holiday' ELSE 'ordinary' END AS day_type,
    revenue FROM daily
)
SELECT day_type, count(*)::BIGINT AS n_days, sum(revenue)::DECIMAL(28,2) AS revenue,
  sum(revenue)::DOUBLE / count(*) AS mean_daily_revenue
FROM typed GROUP BY 1
