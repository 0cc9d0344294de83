-- Own supply and population by city, by state and overall.
SELECT category_group, CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS geo_level,
       state, city, count(*) AS area_count, count(*) FILTER (own_supply = 0) AS unserved_areas,
       sum(own_supply)::BIGINT AS supply, sum(total_individuals) AS total_individuals,
       CASE WHEN sum(total_individuals) > 0 THEN sum(own_supply) / sum(total_individuals) ELSE 0 END AS density
FROM unpooled_supply
GROUP BY category_group, ROLLUP (state, city)
