-- needs: receipts
SELECT min("timestamp") AS first_time, max("timestamp") AS last_time,
  CAST(min("timestamp") AS DATE) AS first_day, CAST(max("timestamp") AS DATE) AS last_day FROM receipts
