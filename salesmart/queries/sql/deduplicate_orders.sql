SELECT min(id) AS id, customer_id, product_id, quantity, sale_amount, region, sale_time, count(*) AS copies
FROM shop_orders
GROUP BY ALL
