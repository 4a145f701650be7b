-- needs: receipts
SELECT "timestamp", receipt_id, receipt_type, gross_sales, discounts, total_collected, payment_type,
  description, cashier_name, customer_name, status, store_id, n_wash, n_dry, n_fold, n_detergent, n_fabcon,
  n_bleach, is_titan, is_full_load, has_extra
FROM receipts
