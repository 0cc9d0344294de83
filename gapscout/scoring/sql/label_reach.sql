-- The exact number of listings, businesses and postal codes of each label.
SELECT label, count(*) AS listing_count, count(DISTINCT business_id) AS business_count,
       count(DISTINCT postal_code) AS postal_code_count
FROM held_labels
WHERE label <> ''
GROUP BY label
