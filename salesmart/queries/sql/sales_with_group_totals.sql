-- uses: complete_orders
SELECT DISTINCT region, product_id, count(*) OVER pair AS sale_count,
       (sum(sale_amount) OVER pair)::DECIMAL(28, 2) AS sale_amount,
       count(*) OVER by_region AS region_count, (sum(sale_amount) OVER by_region)::DECIMAL(28, 2) AS region_amount,
       region_amount::DOUBLE / region_count AS region_average,
       count(*) OVER by_product AS product_count, (sum(sale_amount) OVER by_product)::DECIMAL(28, 2) AS product_amount,
       product_amount::DOUBLE / product_count AS product_average
FROM complete_orders
WINDOW pair AS (PARTITION BY region, product_id), by_region AS (PARTITION BY region),
       by_product AS (PARTITION BY product_id)
