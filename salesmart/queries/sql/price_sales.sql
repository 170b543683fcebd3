-- uses: normalize_prices
SELECT id, product_id, quantity, sale_amount, price AS list_price,
       (quantity * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS list_amount,
       (sale_amount - list_amount)::DECIMAL(28, 2) AS difference
FROM shop_orders LEFT JOIN (SELECT * FROM normalize_prices WHERE is_list_price) USING (product_id)
