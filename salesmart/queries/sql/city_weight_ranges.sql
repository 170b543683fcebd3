-- uses: populated_cities
SELECT *, (sum(population) OVER (ORDER BY sheet_row) - population + 1)::BIGINT AS range_start,
       (sum(population) OVER (ORDER BY sheet_row))::BIGINT AS range_end, (sum(population) OVER ())::BIGINT AS total
FROM populated_cities
