-- needs: customers
SELECT customer_name FROM customers ORDER BY customer_name NULLS FIRST
