-- uses: complete_orders
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(sale_amount) OVER best_first AS up_to,
           sum(sale_amount) OVER (PARTITION BY region) AS total
    FROM (SELECT region, product_id, sum(sale_amount)::DECIMAL(28, 2) AS sale_amount FROM complete_orders GROUP BY ALL)
    WHERE sale_amount > 0
    WINDOW best_first AS (PARTITION BY region ORDER BY sale_amount DESC, product_id)
)
SELECT * EXCLUDE (up_to, total), up_to::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (up_to - sale_amount) * 100 < total * 80 THEN 'A'
            WHEN (up_to - sale_amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
