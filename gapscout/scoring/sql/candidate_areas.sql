-- The areas with a listing and with shares. Areas of one scope are standardized and scored together.
SELECT DISTINCT '' AS scope, * EXCLUDE (src_order, business_id, name, stars, review_count, categories)
FROM join_listings_to_areas
WHERE ratio_under_25k IS NOT NULL
