-- uses: minors
SELECT * FROM shop_orders ANTI JOIN minors ON customer_id = minors.id
