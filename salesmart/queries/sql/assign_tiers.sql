-- uses: customer_totals
SELECT id AS customer_id, revenue::DECIMAL(28, 2) AS revenue,
       (101 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS score,
       CASE WHEN score <= 10 THEN 0 WHEN score <= 30 THEN 1 WHEN score <= 80 THEN 2 WHEN score <= 97 THEN 3
            ELSE 4 END AS tier
FROM customer_totals
