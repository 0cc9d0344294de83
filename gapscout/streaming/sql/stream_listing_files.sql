-- The clean listings of the listing files, with the cities of the standing map.
SELECT * EXCLUDE (src_order)
FROM clean_listings(listings => listings_in_file_order, city_consensus => city_consensus)
