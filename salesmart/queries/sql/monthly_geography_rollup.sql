-- uses: complete_orders
SELECT CASE grouping(month, province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'month'
            ELSE 'all' END AS level,
       month, province, city, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount, sum(sale_amount)::DOUBLE / count(*) AS aov
FROM (
    SELECT date_trunc('month', sale_time)::DATE AS month, c.region AS province, city, customer_id, sale_amount
    FROM complete_orders LEFT JOIN shop_customers AS c ON customer_id = c.id
)
GROUP BY ROLLUP (month, province, city)
HAVING count(*) > 0
