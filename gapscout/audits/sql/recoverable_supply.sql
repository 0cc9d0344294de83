-- The supply that repaired postal codes and states would add to each group and area.
WITH recoded AS (
    SELECT *, regexp_replace(voting_code, '-[0-9]{4}$', '') AS short_code,
           repeat('0', 5 - length(short_code)) || short_code AS code
    FROM tidy_listings
    WHERE review_count IS NOT NULL
), areas AS (
    SELECT *, count(*) OVER (PARTITION BY postal_code) AS states FROM area_profiles
), gains AS (
    SELECT category_group, code AS postal_code,
           count(areas.state) AS code_repairs, count(*) - count(areas.state) AS state_repairs
    FROM recoded JOIN default_groups ON list_has_any(categories, labels)
    LEFT JOIN areas ON code = areas.postal_code AND recoded.state = areas.state
    WHERE business_id IS NOT NULL AND src_order NOT IN (SELECT src_order FROM join_listings_to_areas)
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT areas.postal_code, areas.state
    FROM recoded JOIN areas ON code = areas.postal_code
    WHERE (recoded.state = areas.state OR states = 1) AND ratio_under_25k IS NOT NULL
), supply AS (
    SELECT category_group, postal_code, count(business_id) AS counted FROM group_members GROUP BY ALL
)
SELECT category_group, postal_code, state, coalesce(counted, 0) AS counted, code_repairs, state_repairs,
       scope IS NULL AS new_candidate
FROM gains JOIN listed USING (postal_code)
LEFT JOIN supply USING (category_group, postal_code)
LEFT JOIN candidate_areas USING (postal_code, state)
