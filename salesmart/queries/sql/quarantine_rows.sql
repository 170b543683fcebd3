-- uses: latest_files, typed_rows, passing_rows
SELECT file_name, raw.customer_id AS customer_id, raw.product_id AS product_id, raw.quantity AS quantity,
       raw.sale_amount AS sale_amount, raw.region AS region, raw.sale_time AS sale_time,
       if(complete, 'file_rejected', 'incomplete') AS reason,
       concat_ws(',', if(t.customer_id IS NULL, 'customer_id', NULL), if(t.product_id IS NULL, 'product_id', NULL),
                 if(t.quantity IS NULL, 'quantity', NULL), if(t.sale_amount IS NULL, 'sale_amount', NULL),
                 if(t.region IS NULL, 'region', NULL), if(t.sale_time IS NULL, 'sale_time', NULL)) AS invalid_fields
FROM latest_files JOIN typed_rows AS t USING (file_id)
WHERE NOT complete OR file_id NOT IN (SELECT file_id FROM passing_rows)
