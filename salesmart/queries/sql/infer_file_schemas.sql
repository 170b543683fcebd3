WITH cells AS (
    SELECT file_id, field, trim(nullif(raw, ''), ' ') AS text
    FROM batch_rows
    UNPIVOT INCLUDE NULLS (raw FOR field IN (customer_id, product_id, quantity, sale_amount, region, sale_time))
), inferred AS (
    SELECT file_id, field, count(text) AS value_count,
           CASE WHEN count(text) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
                WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
                     AND min(text) >= '0001'
                     AND count(TRY_CAST(text AS TIMESTAMP)) = count(text) THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM cells
    GROUP BY file_id, field
)
SELECT *,
       CASE WHEN field IN ('customer_id', 'quantity') THEN inferred_type <> 'integer'
            WHEN field = 'sale_amount' THEN inferred_type NOT IN ('integer', 'decimal')
            WHEN field = 'sale_time' THEN inferred_type <> 'timestamp'
            ELSE false END AS drifted
FROM inferred
