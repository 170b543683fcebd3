-- uses: complete_orders
SELECT DISTINCT * EXCLUDE (id, run_date) FROM complete_orders
