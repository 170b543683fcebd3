-- uses: complete_orders
WITH marked AS (
    SELECT *,
           sale_time > lag(sale_time) OVER (PARTITION BY customer_id ORDER BY sale_time, id)
                       + INTERVAL 30 MINUTE AS opens
    FROM complete_orders
)
SELECT customer_id, min(sale_time) AS visit_start, max(sale_time) AS visit_end, count(*) AS sale_count,
       sum(quantity)::BIGINT AS quantity, sum(sale_amount)::DECIMAL(28, 2) AS sale_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sale_time, id) AS visit FROM marked)
GROUP BY customer_id, visit
