WITH calendar AS (
    SELECT unnest(['North', 'South', 'East', 'West']) AS region, day::DATE AS sale_day
    FROM range(DATE '2023-09-01', DATE '2024-09-01', INTERVAL 1 DAY) AS days(day)
), daily AS (
    SELECT region, sale_day, count(id) AS sale_count
    FROM calendar LEFT JOIN (SELECT *, sale_time::DATE AS sale_day FROM shop_orders) USING (region, sale_day)
    GROUP BY ALL
)
SELECT d.region, d.sale_day, d.sale_count, median(past.sale_count) AS usual_count,
       CASE WHEN d.sale_count < usual_count / 2 THEN 'low' WHEN d.sale_count > usual_count * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM daily AS d
JOIN daily AS past ON past.region = d.region AND d.sale_day - past.sale_day IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.sale_day >= '2023-10-27'
GROUP BY d.region, d.sale_day, d.sale_count
