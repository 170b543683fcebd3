SELECT c.id AS customer_id, province, sales_region, count(o.id) AS orders_count,
       count(*) FILTER (o.region <> sales_region) AS orders_elsewhere
FROM (
    SELECT id, region AS province,
           CASE region WHEN 'Нижегородская обл' THEN 'North' WHEN 'Рязанская обл' THEN 'West'
                       WHEN 'респ Татарстан' THEN 'South' ELSE 'East' END AS sales_region
    FROM shop_customers
) AS c
LEFT JOIN shop_orders AS o ON o.customer_id = c.id
GROUP BY ALL
