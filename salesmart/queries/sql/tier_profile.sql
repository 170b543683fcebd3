-- uses: customer_totals
SELECT category, count(id) AS customers, count(id) / nullif(sum(count(id)) OVER (), 0) AS share,
       declared::DOUBLE AS declared_share, count(id) FILTER (orders_count < low) AS below_range,
       count(id) FILTER (orders_count BETWEEN low AND high) AS in_range,
       count(id) FILTER (orders_count > high) AS above_range, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS sale_amount
FROM (VALUES (0, 0.10, 0, 0), (1, 0.20, 1, 5), (2, 0.50, 6, 10), (3, 0.17, 11, 15), (4, 0.03, 15, 20))
     AS tiers(category, declared, low, high)
LEFT JOIN customer_totals USING (category)
GROUP BY category, declared
