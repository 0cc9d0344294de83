-- The delivered listings and the usable updates, as versions of their business.
SELECT business_id, name, city, state, stars, review_count, categories, postal_code,
       src_order, update_id, timezone('UTC', changed_at) AS changed_at, removed IS true AS removed
FROM (FROM listings UNION ALL BY NAME FROM listing_updates WHERE changed_at IS NOT NULL)
WHERE business_id IS NOT NULL
