-- uses: weekly_sales
SELECT *,
       CASE WHEN run_date = DATE '2024-05-14' THEN TIMESTAMPTZ '2024-09-18 09:00:00+00'
            ELSE TIMESTAMPTZ '2024-09-17 12:45:00+00' END AS load_at
FROM weekly_sales
