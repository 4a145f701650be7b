-- needs: receipts
SELECT "timestamp", receipt_id, gross_sales, customer_name, store_id FROM receipts
