-- The latest version of each business that is still present.
SELECT * EXCLUDE (changed_at, removed)
FROM listing_versions
WINDOW newest_first AS (PARTITION BY business_id ORDER BY changed_at DESC NULLS LAST, update_id DESC, src_order DESC)
QUALIFY row_number() OVER newest_first = 1 AND NOT removed
