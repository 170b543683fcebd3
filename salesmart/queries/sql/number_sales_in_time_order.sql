SELECT id, region, row_number() OVER (ORDER BY sale_time NULLS LAST, id) AS sale_no,
       row_number() OVER regional AS region_sale_no,
       (sum(coalesce(sale_amount, 0)) OVER regional)::DECIMAL(28, 2) AS region_amount_to_date
FROM shop_orders
WINDOW regional AS (PARTITION BY region ORDER BY sale_time NULLS LAST, id)
