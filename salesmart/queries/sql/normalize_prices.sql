SELECT *,
       product_id IS NOT NULL AND price IS NOT NULL
       AND count(price) OVER (PARTITION BY product_id ORDER BY sheet_row) = 1 AS is_list_price
FROM (
    SELECT sheet_row, product_id,
           CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+([.,][0-9]+)? *')
                THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(18, 2)) END AS price
    FROM goods
)
