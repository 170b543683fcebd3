-- uses: price_sales, complete_orders
SELECT id, product_id, sale_amount, list_amount,
       CASE WHEN list_price IS NULL THEN 'no_price' WHEN difference < 0 THEN 'below' ELSE 'above' END AS alert
FROM price_sales SEMI JOIN complete_orders USING (id)
WHERE list_price IS NULL OR abs(difference) * 10 > abs(list_amount)
