-- The typed records of the good listing lines.
SELECT file_name, business_id, name, city, state, stars, review_count, categories, postal_code
FROM decoded_listing_lines
WHERE verdict = 'good'
