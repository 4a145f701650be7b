-- needs: receipts
SELECT DISTINCT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  customer_name FROM receipts ORDER BY 1
