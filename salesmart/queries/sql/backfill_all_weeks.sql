-- uses: accepted_rows
SELECT run_date, region, product_id, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount, avg(sale_amount) AS aov
FROM accepted_rows
GROUP BY ALL
