-- The current records as one delivery, the untouched ones first.
SELECT * EXCLUDE (update_id) REPLACE (row_number() OVER (ORDER BY update_id NULLS FIRST, src_order) AS src_order)
FROM upsert_listings
