-- The inhabited areas of each city pooled into one, whose code names the state and the city.
SELECT scope, to_json([state, city])::VARCHAR AS postal_code, state, city, count(*) AS area_count,
       sum(COLUMNS('.*ratio_.*') * total_individuals) / sum(total_individuals) AS '\0',
       sum(total_individuals) AS total_individuals
FROM candidate_areas
WHERE city IS NOT NULL AND total_individuals > 0
GROUP BY scope, state, city
