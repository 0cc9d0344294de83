-- How often each top-level field of the listing lines has each JSON type.
SELECT name AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS line_count,
       count(DISTINCT file_name) AS file_count,
       name IN ('business_id', 'name', 'city', 'state', 'stars', 'review_count', 'categories', 'postal_code') AS is_kept
FROM listing_line_fields
GROUP BY ALL
