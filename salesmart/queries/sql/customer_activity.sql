-- uses: customer_totals
SELECT id AS customer_id, region, category, orders_count FROM customer_totals
