SELECT customer_id, category::BIGINT * 5 AS cap, count(*) AS orders_count, greatest(cap - count(*), 0) AS remaining,
       list(sale_time ORDER BY sale_time)[cap] AS reached_at
FROM shop_orders JOIN shop_customers AS c ON customer_id = c.id
WHERE sale_time IS NOT NULL AND category BETWEEN 1 AND 4
GROUP BY customer_id, category
