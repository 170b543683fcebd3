-- uses: complete_orders
SELECT dimension, member, count(*) AS sale_count, sum(sale_amount)::DECIMAL(28, 2) AS sale_amount,
       sum(sale_amount)::DOUBLE / count(*) AS average_sale_amount
FROM (
    SELECT unnest(['region', 'product']) AS dimension, unnest([region, product_id]) AS member, sale_amount
    FROM complete_orders
)
GROUP BY ALL
