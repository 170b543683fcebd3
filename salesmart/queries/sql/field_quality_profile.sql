-- uses: latest_files, typed_rows
SELECT run_date, field, count(*) FILTER (coalesce(text, '') = '') AS empty_rows, count(value) AS valid_rows,
       count(*) - empty_rows - valid_rows AS malformed_rows, count(DISTINCT value) AS distinct_values,
       coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM (
    SELECT run_date,
           unnest(['customer_id', 'product_id', 'quantity', 'sale_amount', 'region', 'sale_time']) AS field,
           unnest([raw.customer_id, raw.product_id, raw.quantity, raw.sale_amount, raw.region, raw.sale_time]) AS text,
           unnest([customer_id::VARCHAR, product_id, quantity::VARCHAR, sale_amount::VARCHAR, region,
                   sale_time::VARCHAR]) AS value
    FROM latest_files JOIN typed_rows USING (file_id)
)
GROUP BY run_date, field
