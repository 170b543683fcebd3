-- uses: customer_activity
SELECT *, category::BIGINT * 5 - orders_count AS remaining FROM customer_activity WHERE remaining > 0
