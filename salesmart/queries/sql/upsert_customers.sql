WITH people AS (
    SELECT *, CASE WHEN birthdate IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(second_name, ' ') <> ''
                        AND trim(surname, ' ') <> ''
                   THEN [lower(trim(first_name, ' ')), lower(trim(second_name, ' ')), lower(trim(surname, ' ')),
                         birthdate::VARCHAR] END AS person
    FROM (SELECT * FROM shop_customers UNION ALL BY NAME SELECT * FROM signups)
), accounts AS (
    SELECT * FROM people WHERE id IS NOT NULL
), latest AS (
    SELECT * FROM people WHERE signup_no IS NOT NULL AND person IS NOT NULL
    QUALIFY signup_no = max(signup_no) OVER (PARTITION BY person)
)
SELECT a.id, a.first_name, a.second_name, a.surname,
       if(s.address IS NULL, a.region, s.region) AS region, if(s.address IS NULL, a.city, s.city) AS city,
       coalesce(s.address, a.address) AS address, a.birthdate, a.registered_at, a.category,
       if(s.address IS NULL, 'kept', 'updated') AS action
FROM accounts AS a LEFT JOIN latest AS s USING (person)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM accounts) + row_number() OVER (ORDER BY signup_no),
       first_name, second_name, surname, region, city, address, birthdate, registered_at, category, 'inserted'
FROM latest ANTI JOIN accounts USING (person)
