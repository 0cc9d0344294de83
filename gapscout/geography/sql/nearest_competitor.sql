-- Each group's nearest competitor to each centre.
SELECT category_group, postal_code, state, total_individuals, distance_km, src_order, business_id,
       competitor_postal_code, competitor_state
FROM competitor_distances LEFT JOIN area_profiles USING (postal_code, state)
QUALIFY row_number() OVER (PARTITION BY category_group, postal_code, state ORDER BY round(distance_km, 6), src_order) = 1
