-- uses: typed_rows
WITH sales AS (
    SELECT 'batch_rows' AS source, customer_id, product_id FROM typed_rows
    UNION ALL SELECT 'shop_orders', customer_id, product_id FROM shop_orders
)
SELECT source, 'unknown_customer' AS rule, customer_id::VARCHAR AS key_value, count(*) AS row_count
FROM sales ANTI JOIN shop_customers ON customer_id = id WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source, 'unknown_product', product_id, count(*)
FROM sales ANTI JOIN goods USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'goods', 'repeated_product', product_id, count(*) FROM goods GROUP BY product_id HAVING count(product_id) > 1
