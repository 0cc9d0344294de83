-- The three most successful different businesses of each group and postal code.
WITH businesses AS (
    SELECT category_group, postal_code, src_order, business_success
    FROM group_members
    WHERE business_id IS NOT NULL AND business_success IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_group, postal_code, business_id
                               ORDER BY round(business_success, 9) DESC, src_order) = 1
)
SELECT category_group, postal_code,
       row_number() OVER (place ORDER BY round(business_success, 9) DESC, src_order) AS competitor_rank,
       count(*) OVER place AS competitor_count, business_id, name, stars, review_count, business_success
FROM businesses JOIN clean_listings USING (src_order, postal_code)
WINDOW place AS (PARTITION BY category_group, postal_code)
QUALIFY competitor_rank <= 3
