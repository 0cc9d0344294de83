-- The areas of the clean listings and of the profiles.
WITH listed AS (
    SELECT postal_code, state, count(*) AS listed FROM clean_listings WHERE state IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT postal_code, state, listed, total_individuals FROM listed FULL JOIN area_profiles USING (postal_code, state)
)
SELECT postal_code, state, coalesce(listed, 0) AS listing_count, total_individuals,
       CASE WHEN listed IS NULL THEN 'no_listings'
            WHEN total_individuals IS NOT NULL THEN 'matched'
            WHEN postal_code IN (SELECT postal_code FROM area_profiles) THEN 'other_state'
            ELSE 'no_profile' END AS status
FROM sides
