-- uses: accepted_rows
SELECT id AS kept_id, * EXCLUDE (id)
FROM shop_orders
WHERE sale_time IS NULL OR sale_time < '2024-01-01' OR sale_time >= '2024-04-01'
UNION ALL
SELECT NULL, customer_id, product_id, quantity, sale_amount, region, sale_time
FROM accepted_rows
WHERE sale_time >= '2024-01-01' AND sale_time < '2024-04-01'
