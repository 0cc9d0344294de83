-- Each area's most recent valid position.
SELECT postal_code, state, latitude, longitude FROM area_centres
WHERE postal_code IS NOT NULL AND state IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY centre_id = max(centre_id) OVER (PARTITION BY postal_code, state)
