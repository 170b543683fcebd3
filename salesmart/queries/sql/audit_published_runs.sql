-- uses: run_dates, warehouse_sales_totals
WITH sold AS (SELECT * EXCLUDE (aov) FROM warehouse_sales_totals),
summed AS (
    SELECT run_date, region, product_id, coalesce(sum(quantity), 0), coalesce(sum(sale_amount), 0)
    FROM warehouse_staging
    GROUP BY ALL
),
wrong_products AS (
    SELECT DISTINCT run_date, region, product_id
    FROM ((FROM sold EXCEPT FROM summed) UNION ALL (FROM summed EXCEPT FROM sold))
),
staged AS (SELECT * EXCLUDE (id) FROM warehouse_staging),
served AS (SELECT * EXCLUDE (row_no, load_at) FROM warehouse_serving),
wrong_rows AS ((FROM staged EXCEPT ALL FROM served) UNION ALL (FROM served EXCEPT ALL FROM staged)),
findings AS (
    SELECT run_date, 'sale' AS kind, sale_amount AS amount FROM warehouse_sales
    UNION ALL SELECT run_date, 'staged', sale_amount FROM staged
    UNION ALL SELECT run_date, 'served', sale_amount FROM served
    UNION ALL SELECT run_date, 'wrong product', NULL FROM wrong_products
    UNION ALL SELECT run_date, 'wrong row', NULL FROM wrong_rows
    UNION ALL SELECT run_date, 'scheduled', NULL FROM run_dates
)
SELECT run_date, count(*) FILTER (kind = 'sale') AS sale_rows, count(*) FILTER (kind = 'staged') AS staged_rows,
       count(*) FILTER (kind = 'served') AS served_rows,
       coalesce(sum(amount) FILTER (kind = 'sale'), 0)::DECIMAL(28, 2) AS sale_amount,
       coalesce(sum(amount) FILTER (kind = 'staged'), 0)::DECIMAL(28, 2) AS staged_amount,
       coalesce(sum(amount) FILTER (kind = 'served'), 0)::DECIMAL(28, 2) AS served_amount,
       count(*) FILTER (kind = 'wrong product') AS staging_mismatches,
       count(*) FILTER (kind = 'wrong row') AS serving_mismatches,
       staging_mismatches + serving_mismatches = 0 AS agrees
FROM findings
GROUP BY run_date
