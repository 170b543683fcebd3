-- Customers who registered before turning 18.
SELECT id
FROM shop_customers
WHERE year(registered_at) * 10000 + month(registered_at) * 100 + day(registered_at)
      < (year(birthdate) + 18) * 10000 + month(birthdate) * 100 + day(birthdate)
