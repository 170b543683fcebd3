SELECT region, sale_time AS silent_from, lead(sale_time) OVER (PARTITION BY region ORDER BY sale_time) AS silent_until
FROM shop_orders
WHERE region IN ('North', 'South', 'East', 'West') AND sale_time IS NOT NULL
QUALIFY coalesce(silent_until, max(sale_time) OVER ()) >= sale_time + INTERVAL 6 HOUR
