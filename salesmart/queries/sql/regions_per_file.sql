-- uses: latest_files, typed_rows
SELECT file_name, region, count(*) AS row_count, region IS NOT DISTINCT FROM file_region AS matches_file
FROM latest_files JOIN typed_rows USING (file_id)
GROUP BY file_name, region, file_region
