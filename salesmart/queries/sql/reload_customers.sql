WITH reloaded AS (
    SELECT *, NULL::BIGINT AS signup_no
    FROM shop_customers
    WHERE registered_at IS NULL OR registered_at < '2024-06-03' OR registered_at >= '2024-09-01'
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY signup_no) AS id
    FROM signups
    WHERE registered_at >= '2024-06-03' AND registered_at < '2024-09-01' AND coalesce(length(address), 0) <= 200
      AND greatest(0, length(first_name), length(second_name), length(surname), length(region), length(city)) <= 50
)
SELECT *, (SELECT count(*) FROM shop_orders WHERE customer_id = reloaded.id) AS orders_count FROM reloaded
