-- needs: receipts
SELECT DISTINCT customer_name FROM receipts
