-- The listings that cleaning keeps, with their code's consensus city.
SELECT src_order, business_id, name, city_consensus AS city, state, stars, review_count, categories, postal_code
FROM tidy_listings LEFT JOIN city_consensus USING (postal_code)
WHERE is_kept
