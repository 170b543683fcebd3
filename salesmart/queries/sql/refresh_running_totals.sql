-- uses: expected_files, passing_rows
WITH landed AS (
    SELECT *, date_trunc('month', landed_at)::DATE AS landed_in FROM batch_files JOIN expected_files USING (file_name)
), standing AS (
    SELECT month, file_id
    FROM (SELECT DISTINCT landed_in AS month FROM landed) JOIN landed ON landed_in <= month
    QUALIFY row_number() OVER (PARTITION BY month, file_name ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT month, region, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS quantity,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount
FROM standing JOIN passing_rows USING (file_id)
GROUP BY ALL
