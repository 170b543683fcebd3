-- uses: expected_files, latest_files, typed_rows
SELECT e.run_date, e.file_region AS region, e.file_name,
       (SELECT count(*) FROM batch_files WHERE batch_files.file_name = e.file_name) AS deliveries,
       count(complete) AS total_rows, count(*) FILTER (complete) AS complete_rows,
       CASE WHEN landed_at IS NULL THEN 'missing' WHEN total_rows = 0 THEN 'empty'
            WHEN complete_rows * 100 >= total_rows * 95 THEN 'loaded' ELSE 'rejected' END AS status,
       landed_at > e.run_date + TIME '12:45:00' AS late
FROM expected_files AS e LEFT JOIN latest_files USING (file_name) LEFT JOIN typed_rows USING (file_id)
GROUP BY e.run_date, e.file_region, e.file_name, landed_at
