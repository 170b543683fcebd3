-- uses: accepted_rows
SELECT customer_id, product_id, quantity, sale_amount, region, sale_time
FROM accepted_rows
WHERE customer_id IN (SELECT id FROM shop_customers)
EXCEPT
SELECT * EXCLUDE (id) FROM shop_orders
