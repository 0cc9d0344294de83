-- The city of each postal code before and after the updates.
SELECT postal_code, earlier.city_consensus AS old_city, later.city_consensus AS new_city,
       CASE WHEN old_city IS NULL THEN 'added'
            WHEN new_city IS NULL THEN 'removed'
            WHEN old_city <> new_city THEN 'changed'
            ELSE 'same' END AS status
FROM city_consensus AS earlier FULL JOIN city_consensus(listings => current_listings) AS later USING (postal_code)
