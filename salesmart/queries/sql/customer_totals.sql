-- Customers with the number and amount of their sales.
SELECT c.*, count(o.id) AS orders_count, coalesce(sum(o.sale_amount), 0) AS revenue
FROM shop_customers AS c LEFT JOIN shop_orders AS o ON o.customer_id = c.id
GROUP BY ALL
