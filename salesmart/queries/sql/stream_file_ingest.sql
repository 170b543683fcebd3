-- uses: latest_files, passing_rows
SELECT file_name, run_date, file_id,
       CASE WHEN count(sale_time) > 0 THEN 'loaded' WHEN file_id IN (SELECT file_id FROM batch_rows) THEN 'rejected'
            ELSE 'empty' END AS status,
       count(sale_time) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount
FROM latest_files LEFT JOIN passing_rows USING (file_id)
GROUP BY file_name, run_date, file_id
