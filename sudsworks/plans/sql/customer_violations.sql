-- needs: customers
SELECT customer_id, 'missing name' AS violation FROM customers WHERE customer_name IS NULL
