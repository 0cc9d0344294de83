-- The business ids with several clean listings.
SELECT business_id, count(*) AS row_count,
       count(DISTINCT (name, city, state, stars, review_count, categories, postal_code)) AS version_count,
       count(DISTINCT postal_code) AS postal_code_count,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM clean_listings
WHERE business_id IS NOT NULL
GROUP BY business_id
HAVING count(*) > 1
