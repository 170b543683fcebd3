-- The scheduled Tuesdays.
SELECT CAST(day AS DATE) AS run_date
FROM generate_series(DATE '2023-08-15', DATE '2024-09-17', INTERVAL 7 DAY) AS days(day)
