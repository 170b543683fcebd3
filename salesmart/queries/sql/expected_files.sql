-- The file that each region owes for each run date.
-- uses: run_dates
SELECT run_date, file_region, file_region || '_' || isoyear(run_date) || '_' || week(run_date) || '.csv' AS file_name
FROM (SELECT run_date, unnest(['North', 'South', 'East', 'West']) AS file_region FROM run_dates)
