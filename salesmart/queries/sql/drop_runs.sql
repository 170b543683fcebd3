-- uses: weekly_sales
SELECT run_date, count(*) AS aggregate_rows, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount
FROM weekly_sales
WHERE run_date NOT IN ('2023-08-15', '2024-05-14', '2024-05-21', '2024-05-28', '2024-06-04')
GROUP BY ALL
