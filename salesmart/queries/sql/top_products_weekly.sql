-- uses: weekly_sales
SELECT run_date, region,
       (row_number() OVER (PARTITION BY run_date, region ORDER BY sale_amount DESC, product_id))::INTEGER AS position,
       product_id, quantity, sale_amount
FROM weekly_sales
QUALIFY position <= 10
