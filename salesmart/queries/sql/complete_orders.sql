-- Stored sales without a null.
-- uses: dated_orders
SELECT * FROM dated_orders WHERE COLUMNS(*) IS NOT NULL
