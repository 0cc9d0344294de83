-- The records that were current at the end of each month with a change.
SELECT * REPLACE (row_number() OVER (ORDER BY month_start, business_id) AS src_order)
FROM (
    SELECT *
    FROM listing_versions
    JOIN (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start FROM listing_versions)
        ON coalesce(changed_at, '-infinity') < month_start + INTERVAL 1 MONTH
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY month_start, business_id ORDER BY changed_at DESC NULLS LAST, update_id DESC, src_order DESC) = 1
)
