WITH members AS (
    SELECT id AS customer_id, date_trunc('month', registered_at)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM shop_customers
)
SELECT cohort, ((year(sale_time) - year(cohort)) * 12 + month(sale_time) - month(cohort))::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
       coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount
FROM members JOIN shop_orders USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_size
