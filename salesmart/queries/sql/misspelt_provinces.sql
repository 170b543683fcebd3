-- uses: customer_totals
WITH listed AS (
    SELECT region, lower(regexp_replace(region, '[^\p{L}]', '', 'g')) AS letters
    FROM cities
    WHERE letters <> ''
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY letters)
), regions AS (
    SELECT * FROM (VALUES ('Нижегородская обл', 'North'), ('Рязанская обл', 'West'), ('респ Татарстан', 'South'))
    AS mapping(province, sales_region)
)
SELECT c.region AS province, listed.region AS listed_province, coalesce(typed.sales_region, 'East') AS sales_region,
       CASE WHEN listed.region IS NOT NULL THEN coalesce(meant.sales_region, 'East') END AS listed_sales_region,
       count(*) AS customers, sum(revenue)::DECIMAL(28, 2) AS sale_amount
FROM (SELECT * FROM customer_totals ANTI JOIN cities USING (region)) AS c
LEFT JOIN listed ON letters = lower(regexp_replace(c.region, '[^\p{L}]', '', 'g'))
LEFT JOIN regions AS typed ON typed.province = c.region
LEFT JOIN regions AS meant ON meant.province = listed.region
WHERE c.region IS NOT NULL
GROUP BY 1, 2, 3, 4
