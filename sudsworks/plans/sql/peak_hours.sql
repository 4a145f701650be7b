-- needs: receipts
SELECT isodow("timestamp")::INTEGER AS weekday, hour("timestamp")::INTEGER AS hour,
  sum(n_fold)::BIGINT AS loads, date_trunc('hour', max("timestamp"))::TIMESTAMP AS sample_time
FROM receipts GROUP BY 1, 2 ORDER BY 1, 2
