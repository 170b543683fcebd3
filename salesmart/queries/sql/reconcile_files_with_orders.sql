-- uses: load_sales_facts, complete_orders
WITH delivered AS (SELECT * EXCLUDE (run_date) FROM load_sales_facts),
kept AS (SELECT * EXCLUDE (id, run_date) FROM complete_orders),
sides AS (
    SELECT *, 0 AS side FROM (SELECT * FROM delivered INTERSECT ALL SELECT * FROM kept)
    UNION ALL SELECT *, 1 FROM (SELECT * FROM delivered EXCEPT ALL SELECT * FROM kept)
    UNION ALL SELECT *, -1 FROM (SELECT * FROM kept EXCEPT ALL SELECT * FROM delivered)
)
SELECT date_trunc('week', sale_time)::DATE + 8 AS run_date, region, count(*) FILTER (side = 0) AS matched_rows,
       count(*) FILTER (side = 1) AS file_only_rows, count(*) FILTER (side = -1) AS stored_only_rows,
       sum(side * sale_amount::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount_difference
FROM sides
GROUP BY ALL
