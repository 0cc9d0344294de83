-- The distance between every two centres.
SELECT centre.postal_code, centre.state, place.postal_code AS other_code, place.state AS other_state,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(place.latitude - centre.latitude) / 2), 2)
           + cos(radians(centre.latitude)) * cos(radians(place.latitude))
           * pow(sin(radians(place.longitude - centre.longitude) / 2), 2)))) AS distance_km
FROM current_centres AS centre JOIN current_centres AS place ON true
