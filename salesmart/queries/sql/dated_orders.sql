-- Stored sales with the Tuesday after their week.
SELECT *, CAST(sale_time AS DATE) + CAST(9 - isodow(sale_time) AS INTEGER) AS run_date FROM shop_orders
