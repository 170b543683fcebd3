-- uses: expected_files, accepted_rows
WITH loaded AS (SELECT file_region, run_date, sum(sale_amount)::DOUBLE AS amount FROM accepted_rows GROUP BY ALL)
SELECT e.file_region AS region, e.run_date, earlier.run_date AS previous_run, later.run_date AS next_run,
       coalesce((earlier.amount * (later.run_date - e.run_date) + later.amount * (e.run_date - earlier.run_date))
                / (later.run_date - earlier.run_date), earlier.amount, later.amount) AS estimated_amount
FROM (SELECT * FROM expected_files ANTI JOIN loaded USING (file_region, run_date)) AS e
ASOF LEFT JOIN loaded AS earlier ON earlier.file_region = e.file_region AND earlier.run_date < e.run_date
ASOF LEFT JOIN loaded AS later ON later.file_region = e.file_region AND later.run_date > e.run_date
WHERE e.run_date BETWEEN '2023-09-05' AND '2024-09-03'
