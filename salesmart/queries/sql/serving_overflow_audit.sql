-- uses: weekly_sales
SELECT * EXCLUDE (aov), quantity NOT BETWEEN -32768 AND 32767 AS quantity_overflows,
       abs(sale_amount) >= 131072 AS cents_at_risk
FROM weekly_sales
WHERE quantity_overflows OR cents_at_risk
