WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM shop_orders)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER AS position,
       b.product_id AS other_product_id, count(*) AS shared_buyers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases AS a JOIN purchases AS b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY position <= 5
