-- uses: complete_orders
WITH genders AS (
    SELECT lower(trim(spelling, ' ')) AS name, any_value(gender) AS gender
    FROM person_names
    WHERE kind = 'first_name' AND gender IN ('м', 'ж')
    GROUP BY name
    HAVING count(DISTINCT gender) = 1
), sales AS (
    SELECT customer_id, sale_amount, gender,
           ((year(sale_time) - year(birthdate)) * 10000 + (month(sale_time) - month(birthdate)) * 100
            + day(sale_time) - day(birthdate)) // 10000 AS years
    FROM complete_orders
    JOIN shop_customers AS c ON customer_id = c.id
    LEFT JOIN genders ON name = lower(trim(first_name, ' '))
)
SELECT (CASE WHEN years BETWEEN 18 AND 87 THEN years // 10 * 10 END)::INTEGER AS age_band, gender,
       count(*) AS sale_count, count(DISTINCT customer_id) AS buyers,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount, sum(sale_amount)::DOUBLE / count(*) AS aov
FROM sales
GROUP BY ALL
