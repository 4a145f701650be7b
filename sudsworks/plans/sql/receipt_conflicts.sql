-- needs: 
SELECT receipt_number, count(*)::BIGINT AS n_lines,
  count(DISTINCT (date_text, receipt_type, gross_sales, discounts, net_sales, taxes, total_collected, payment_type,
    description, dining_option, pos_name, store_name, cashier_name, customer_name, customer_contacts, comment,
    status, store_id))::BIGINT AS n_versions,
  count(DISTINCT export_file)::BIGINT AS n_files,
  coalesce(list(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS statuses
FROM pos_receipts GROUP BY 1 HAVING n_versions >= 2
