-- needs: customers
SELECT customer_id, customer_name, email, phone, address FROM customers
