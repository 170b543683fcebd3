-- Named cities with a valid, positive population.
SELECT sheet_row, region, city, CAST(TRY_CAST(population AS INTEGER) AS BIGINT) AS population
FROM cities
WHERE region IS NOT NULL AND city IS NOT NULL
  AND regexp_full_match(cities.population, ' *[+-]?[0-9]+ *') AND TRY_CAST(cities.population AS INTEGER) > 0
