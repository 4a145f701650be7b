-- needs: customers
SELECT province, city, count(*)::BIGINT AS n_customers FROM latest_customers GROUP BY 1, 2
