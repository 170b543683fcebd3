-- uses: complete_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2024-09-02' - max(sale_time)::DATE)::INTEGER AS recency_days, count(*) AS frequency,
           sum(sale_amount)::DECIMAL(28, 2) AS monetary
    FROM complete_orders
    WHERE sale_time < '2024-09-02'
    GROUP BY ALL
)
