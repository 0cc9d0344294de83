-- Each label of the joined listings as a group, if it is supplied in a twentieth of the areas.
SELECT label AS category_group, [label] AS labels, count(*) AS supplied_areas
FROM (
    SELECT DISTINCT label, postal_code
    FROM held_labels SEMI JOIN area_profiles USING (postal_code, state)
    WHERE label <> '' AND business_id IS NOT NULL
) JOIN candidate_areas USING (postal_code)
GROUP BY label
HAVING 20 * count(*) >= (SELECT count(*) FROM candidate_areas)
