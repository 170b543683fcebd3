WITH redeliveries AS (
    SELECT file_id, file_name,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY landed_at, file_id) AS previous_file_id
    FROM batch_files
    QUALIFY previous_file_id IS NOT NULL
), lines AS (
    SELECT file_id, line, row_number() OVER (PARTITION BY file_id, line) AS copy
    FROM (
        SELECT file_id,
               [coalesce(field, '')
                FOR field IN [customer_id, product_id, quantity, sale_amount, region, sale_time]] AS line
        FROM batch_rows
    )
), sized AS (
    SELECT *,
           (SELECT count(*) FROM lines AS earlier JOIN lines AS later USING (line, copy)
            WHERE earlier.file_id = r.previous_file_id AND later.file_id = r.file_id) AS unchanged_rows,
           (SELECT count(*) FROM lines WHERE lines.file_id = r.previous_file_id) AS old_rows,
           (SELECT count(*) FROM lines WHERE lines.file_id = r.file_id) AS new_rows
    FROM redeliveries AS r
)
SELECT * EXCLUDE (old_rows, new_rows),
       old_rows - unchanged_rows AS removed_rows, new_rows - unchanged_rows AS added_rows
FROM sized
