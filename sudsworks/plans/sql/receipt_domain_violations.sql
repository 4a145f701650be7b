-- needs: 
SELECT DISTINCT receipt_number, export_file, 'payment_type' AS column_name, payment_type AS value
FROM pos_receipts WHERE status IS NOT NULL AND status <> 'Cancelled'
  AND payment_type IS NOT NULL AND payment_type NOT IN ('Cash', 'Gcash', 'Card')
