-- uses: run_dates, accepted_rows
SELECT run_date, CASE WHEN run_date < DATE '2024-03-05' THEN 1 ELSE 2 END AS attempt,
       count(file_id) AS sale_rows,
       count(DISTINCT (region, product_id)) FILTER (file_id IS NOT NULL) AS aggregate_rows,
       coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount
FROM run_dates LEFT JOIN accepted_rows USING (run_date)
GROUP BY run_date
