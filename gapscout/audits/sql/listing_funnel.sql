-- The raw listings by their fate.
WITH fated AS (
    SELECT src_order,
           CASE WHEN postal_code IS NULL THEN 'null_code'
                WHEN postal_code IN ('00000', '99999') THEN 'sentinel_code'
                WHEN NOT regexp_full_match(postal_code, '[0-9]+') THEN 'non_numeric_code'
                WHEN review_count IS NULL THEN 'null_review_count'
                WHEN postal_code NOT IN (SELECT postal_code FROM area_profiles) THEN 'no_profile'
                WHEN src_order NOT IN (SELECT src_order FROM join_listings_to_areas) THEN 'state_mismatch'
                WHEN src_order NOT IN (SELECT src_order FROM group_members) THEN 'no_group'
                WHEN business_id IS NULL THEN 'null_business_id'
                ELSE 'supply' END AS fate
    FROM tidy_listings
), fates AS (
    SELECT unnest(['null_code', 'sentinel_code', 'non_numeric_code', 'null_review_count', 'no_profile',
                   'state_mismatch', 'no_group', 'null_business_id', 'supply']) AS fate
)
SELECT fate, count(src_order) AS row_count, row_count / greatest((SELECT count(*) FROM fated), 1) AS row_share
FROM fates LEFT JOIN fated USING (fate)
GROUP BY fate
