-- uses: normalize_prices, populated_cities
WITH usable AS (
    SELECT 'goods' AS lookup, [product_id, price::VARCHAR] AS content
    FROM normalize_prices WHERE product_id <> '' AND price IS NOT NULL
    UNION ALL
    SELECT 'cities', [region, city, population::VARCHAR] FROM populated_cities WHERE region <> '' AND city <> ''
    UNION ALL
    SELECT 'addresses', [region, city, address] FROM addresses WHERE region <> '' AND city <> '' AND address <> ''
    UNION ALL
    SELECT 'person_names', [kind, spelling, gender]
    FROM person_names WHERE kind <> '' AND spelling <> '' AND gender IN ('м', 'ж')
), sizes AS (
    SELECT 'goods' AS lookup, count(*) AS total_rows FROM goods
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'addresses', count(*) FROM addresses
    UNION ALL SELECT 'person_names', count(*) FROM person_names
)
SELECT lookup, total_rows, count(content) AS usable_rows, count(DISTINCT content) AS distinct_rows
FROM sizes LEFT JOIN usable USING (lookup)
GROUP BY ALL
