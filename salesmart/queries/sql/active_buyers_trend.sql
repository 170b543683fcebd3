-- uses: run_dates, dated_orders
WITH sales AS (
    SELECT customer_id, run_date AS week, min(run_date) OVER (PARTITION BY customer_id) AS first_week
    FROM dated_orders
    WHERE customer_id IS NOT NULL
)
SELECT run_date, count(DISTINCT customer_id) FILTER (first_week = run_date) AS new_buyers,
       count(DISTINCT customer_id) FILTER (week = run_date AND first_week < run_date) AS returning_buyers,
       count(DISTINCT customer_id) AS active_buyers,
       count(customer_id) / nullif(active_buyers, 0) AS sales_per_active_buyer
FROM run_dates LEFT JOIN sales ON week BETWEEN run_date - 51 * 7 AND run_date
GROUP BY run_date
