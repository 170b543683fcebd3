-- The latest delivery of each expected name.
-- uses: expected_files
SELECT *
FROM expected_files JOIN batch_files USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
