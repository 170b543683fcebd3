-- The complete rows of every delivery in which at least 95% of the rows are complete.
-- uses: typed_rows
SELECT * EXCLUDE (raw, complete)
FROM typed_rows
QUALIFY complete AND 100 * count_if(complete) OVER (PARTITION BY file_id) >= 95 * count(*) OVER (PARTITION BY file_id)
