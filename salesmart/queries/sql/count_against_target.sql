-- uses: run_dates
SELECT *, target - actual AS shortfall
FROM (
    SELECT 'customers' AS measure, run_date,
           (SELECT count(*) FROM shop_customers WHERE registered_at IS NULL OR registered_at < run_date - 1) AS actual,
           142900::BIGINT AS target
    FROM run_dates
    UNION ALL
    SELECT 'sales', run_date,
           (SELECT count(*) FROM shop_orders WHERE sale_time IS NULL OR sale_time < run_date - 1), 1000000
    FROM run_dates
)
