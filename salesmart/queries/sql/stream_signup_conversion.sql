SELECT o.id AS order_id, customer_id, registered_at, sale_time, sale_amount
FROM shop_orders AS o JOIN shop_customers AS c ON customer_id = c.id
WHERE sale_time >= registered_at AND sale_time < registered_at + INTERVAL 7 DAY
