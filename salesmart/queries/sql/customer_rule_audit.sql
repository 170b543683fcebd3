-- uses: minors
SELECT id AS customer_id, 'under_18' AS rule FROM minors
UNION ALL SELECT id, 'over_87' FROM shop_customers WHERE birthdate < '1937-09-01'
UNION ALL SELECT id, 'before_opening' FROM shop_customers WHERE registered_at < '2023-01-01'
UNION ALL SELECT id, 'bad_category' FROM shop_customers WHERE category NOT BETWEEN 0 AND 4
UNION ALL
SELECT id, 'unknown_city'
FROM shop_customers ANTI JOIN cities USING (region, city) WHERE region IS NOT NULL AND city IS NOT NULL
UNION ALL
SELECT c.id, 'sale_before_registration'
FROM shop_customers AS c SEMI JOIN shop_orders ON customer_id = c.id AND sale_time < registered_at
