-- What the exported warehouse should have staged.
SELECT run_date, region, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sale_amount), 0)::DECIMAL(28, 2) AS sale_amount, avg(sale_amount) AS aov
FROM warehouse_sales
GROUP BY ALL
