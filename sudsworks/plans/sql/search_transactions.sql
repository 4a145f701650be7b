-- needs: receipts
SELECT "timestamp", receipt_id, gross_sales, discounts, total_collected, customer_name,
  description, payment_type, cashier_name FROM receipts ORDER BY "timestamp" DESC, receipt_id
