-- uses: dated_orders
SELECT region || '_' || isoyear(run_date) || '_' || week(run_date) || '.csv' AS file_name, run_date,
       count(*) AS row_count, count(DISTINCT nullif(product_id, '')) AS products,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount
FROM dated_orders
WHERE region IN ('North', 'South', 'East', 'West') AND sale_time IS NOT NULL
GROUP BY region, run_date
