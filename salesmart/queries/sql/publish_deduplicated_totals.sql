-- uses: accepted_rows
WITH sales AS (SELECT DISTINCT customer_id, product_id, quantity, sale_amount, region, sale_time FROM accepted_rows)
SELECT dimension, member, count(*) AS sale_count, sum(sale_amount)::DECIMAL(28, 2) AS sale_amount,
       avg(sale_amount) AS average_sale_amount
FROM (SELECT unnest(['region', 'product']) AS dimension, unnest([region, product_id]) AS member, sale_amount FROM sales)
GROUP BY ALL
