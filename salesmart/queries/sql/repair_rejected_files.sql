-- uses: latest_files, typed_rows, passing_rows
WITH repaired AS (
    SELECT file_name, complete, product_id, region,
           TRY_CAST(regexp_extract(raw.customer_id, '^ *([+-]?[0-9]+) *(\.0)? *$', 1) AS BIGINT) AS customer_id,
           TRY_CAST(regexp_extract(raw.quantity, '^ *([+-]?[0-9]+) *(\.0)? *$', 1) AS INTEGER) AS quantity,
           TRY_CAST(replace(regexp_extract(raw.sale_amount, '^ *[+-]?[0-9]+([.,][0-9]+)? *$'), ',', '.')
                    AS DECIMAL(18, 2)) AS amount,
           CASE WHEN regexp_full_match(raw.sale_time, ' *\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND raw.sale_time NOT LIKE '%.0000 %'
                THEN try_strptime(trim(raw.sale_time, ' '), '%d.%m.%Y %H:%M:%S') ELSE sale_time END AS sold_at
    FROM latest_files JOIN typed_rows USING (file_id) ANTI JOIN passing_rows USING (file_id)
)
SELECT file_name, count(*) AS total_rows, count(*) FILTER (complete) AS complete_before,
       count(*) FILTER (whole) AS complete_after,
       coalesce(sum(amount) FILTER (whole), 0)::DECIMAL(28, 2) AS sale_amount,
       complete_after * 100 >= total_rows * 95 AS recovered
FROM (
    SELECT *, customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
              AND amount IS NOT NULL AND region IS NOT NULL AND sold_at IS NOT NULL AS whole
    FROM repaired
)
GROUP BY file_name
