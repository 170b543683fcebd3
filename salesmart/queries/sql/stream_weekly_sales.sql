-- uses: complete_orders
SELECT run_date, region, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount, sum(sale_amount)::DOUBLE / count(*) AS aov
FROM complete_orders
GROUP BY ALL
