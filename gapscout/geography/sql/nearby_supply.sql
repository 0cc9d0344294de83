-- Each group's competitors and the people within 5 km of each centre.
WITH supply AS (
    SELECT category_group, postal_code, state,
           count(*) AS near, count(*) FILTER (competitor_postal_code != postal_code) AS outside
    FROM competitor_distances WHERE distance_km <= 5
    GROUP BY ALL
), people AS (
    SELECT pair.postal_code, pair.state, sum(total_individuals) AS individuals
    FROM centre_distances AS pair
    JOIN area_profiles AS other ON other_code = other.postal_code AND other_state = other.state
    WHERE distance_km <= 5
    GROUP BY ALL
)
SELECT category_group, postal_code, state, coalesce(near, 0) AS nearby_supply, coalesce(outside, 0) AS outside_supply,
       coalesce(individuals, 0) AS nearby_individuals,
       CASE WHEN individuals > 0 THEN coalesce(near, 0) / individuals ELSE 0 END AS nearby_density
FROM current_centres JOIN default_groups ON true
LEFT JOIN supply USING (category_group, postal_code, state)
LEFT JOIN people USING (postal_code, state)
