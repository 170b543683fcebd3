-- uses: expected_files, complete_orders
WITH weekly AS (
    SELECT run_date, region, count(id) AS sale_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount,
           sum(sale_amount)::DOUBLE / count(id) AS aov
    FROM (SELECT run_date, file_region AS region FROM expected_files) LEFT JOIN complete_orders USING (run_date, region)
    GROUP BY ALL
)
SELECT *, (sale_amount - lag(sale_amount) OVER weeks)::DECIMAL(28, 2) AS amount_change,
       (sum(sale_amount) OVER (weeks ROWS 3 PRECEDING))::DECIMAL(28, 2) AS amount_4_weeks
FROM weekly
WINDOW weeks AS (PARTITION BY region ORDER BY run_date)
