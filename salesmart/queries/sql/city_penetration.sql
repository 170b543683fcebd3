-- uses: populated_cities, customer_totals
SELECT p.region, p.city, population, count(id) AS customers, count(*) FILTER (orders_count > 0) AS buyers,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS sale_amount, 1000 * count(id) / population AS customers_per_1000
FROM (
    SELECT * FROM populated_cities
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY lower(trim(region, ' ')), lower(trim(city, ' ')))
) AS p
LEFT JOIN customer_totals AS c
    ON lower(trim(c.region, ' ')) = lower(trim(p.region, ' ')) AND lower(trim(c.city, ' ')) = lower(trim(p.city, ' '))
GROUP BY p.region, p.city, population
