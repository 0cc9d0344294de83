-- Of the listings that reach the marts, each business's last and all that have no id.
SELECT * FROM listings
WHERE src_order IN (SELECT src_order FROM join_listings_to_areas)
QUALIFY business_id IS NULL OR src_order = max(src_order) OVER (PARTITION BY business_id)
