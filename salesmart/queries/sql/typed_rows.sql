-- Every delivered row with its typed values and, in raw, its text.
SELECT *,
       customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
       AND sale_amount IS NOT NULL AND region IS NOT NULL AND sale_time IS NOT NULL AS complete
FROM (
    SELECT file_id,
           CASE WHEN regexp_full_match(b.customer_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(b.customer_id AS BIGINT) END AS customer_id,
           CASE WHEN length(b.product_id) BETWEEN 1 AND 20 THEN b.product_id END AS product_id,
           CASE WHEN regexp_full_match(b.quantity, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(b.quantity AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(b.sale_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN TRY_CAST(b.sale_amount AS DECIMAL(18, 2)) END AS sale_amount,
           CASE WHEN length(b.region) BETWEEN 1 AND 50 THEN b.region END AS region,
           CASE WHEN regexp_full_match(b.sale_time, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND trim(b.sale_time, ' ') >= '0001'
                THEN TRY_CAST(trim(b.sale_time, ' ') AS TIMESTAMP) END AS sale_time,
           b AS raw
    FROM batch_rows AS b
)
