-- uses: complete_orders
WITH weeks AS (
    SELECT run_date, region, count(*) AS sale_count, count(*) FILTER (copy > 1) AS surplus_rows,
           coalesce(sum(sale_amount) FILTER (copy > 1), 0)::DECIMAL(28, 2) AS surplus_amount,
           count(*) FILTER (copy = 2) AS repeated, count(*) FILTER (copy = 1) AS different
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY customer_id, product_id, quantity, sale_amount, region, sale_time) AS copy
        FROM complete_orders
    )
    GROUP BY run_date, region
),
ordinary AS (SELECT coalesce(sum(repeated) / sum(different), 0) AS usual FROM weeks WHERE repeated <= different / 2)
SELECT run_date, region, sale_count, surplus_rows, surplus_amount, repeated / different AS repeated_share,
       region IN ('North', 'South', 'East', 'West') AND repeated_share > 0.5
           AND repeated > usual * different + 4 * (sqrt(usual * different) + 1) AS loaded_twice
FROM weeks, ordinary
