SELECT o.id, customer_id, sale_time, sale_amount, category::BIGINT * 5 AS cap,
       row_number() OVER (PARTITION BY customer_id ORDER BY sale_time NULLS LAST, o.id) AS sale_number
FROM shop_orders AS o JOIN shop_customers AS c ON customer_id = c.id
QUALIFY sale_number > cap
