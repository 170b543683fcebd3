-- uses: expected_files, passing_rows
WITH deliveries AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) AS turn,
           count(*) OVER (PARTITION BY file_name) AS turns
    FROM batch_files
)
SELECT run_date, coalesce(max(turns) > 1, false) AS rerun,
       count(sale_amount) FILTER (turn = 1) AS sales_before,
       count(sale_amount) FILTER (turn = turns) AS sales_after,
       coalesce(sum(sale_amount) FILTER (turn = 1), 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(sum(sale_amount) FILTER (turn = turns), 0)::DECIMAL(28, 2) AS amount_after
FROM expected_files LEFT JOIN deliveries USING (file_name) LEFT JOIN passing_rows USING (file_id)
GROUP BY run_date
