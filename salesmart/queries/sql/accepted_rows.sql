-- The rows that the load takes, with their file's name, region and run date.
-- uses: passing_rows, latest_files
SELECT * FROM passing_rows JOIN latest_files USING (file_id)
