WITH weeks AS (
    SELECT date_trunc('week', day)::DATE + 8 AS run_date, min(day)::DATE AS period_start,
           max(day)::DATE + 1 AS period_end, count(*)::INTEGER AS days
    FROM range(DATE '2023-09-01', DATE '2024-09-01', INTERVAL 1 DAY) AS calendar(day)
    GROUP BY ALL
)
SELECT weeks.*,
       (SELECT count(*) FROM shop_customers
        WHERE registered_at >= period_start AND registered_at < period_end) AS new_customers,
       count(id) AS sale_count, coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount,
       coalesce(sum(sale_amount), 0)::DOUBLE / days AS amount_per_day
FROM weeks LEFT JOIN shop_orders ON sale_time >= period_start AND sale_time < period_end
GROUP BY run_date, period_start, period_end, days
