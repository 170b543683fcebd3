-- uses: typed_rows
SELECT * EXCLUDE (raw) FROM typed_rows
