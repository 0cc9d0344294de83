-- The records of the listing files as one delivery.
SELECT row_number() OVER (ORDER BY file_name, line_id) AS src_order,
       business_id, name, city, state, stars, review_count, categories, postal_code
FROM decoded_listing_lines
WHERE verdict = 'good'
