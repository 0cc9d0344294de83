-- The distance from every centre to every competitor that has a valid position.
SELECT category_group, centre.postal_code, centre.state, src_order, member.business_id,
       member.postal_code AS competitor_postal_code, member.state AS competitor_state,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(place.latitude - centre.latitude) / 2), 2)
           + cos(radians(centre.latitude)) * cos(radians(place.latitude))
           * pow(sin(radians(place.longitude - centre.longitude) / 2), 2)))) AS distance_km
FROM group_members AS member JOIN listings AS place USING (src_order) JOIN current_centres AS centre ON true
WHERE member.business_id IS NOT NULL AND abs(place.latitude) <= 90 AND abs(place.longitude) <= 180
