SELECT * FROM shop_orders WHERE region IN ('North', 'East', 'West') AND product_id IS DISTINCT FROM '000042'
