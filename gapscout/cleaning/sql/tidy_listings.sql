-- Every raw listing with its normalized fields, its vote, and whether cleaning keeps it.
WITH stripped AS (
    SELECT *,
           regexp_replace(postal_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare_code,
           repeat('0', 5 - length(postal_code)) || postal_code AS padded_code,
           -- DuckDB's own upper-casing does not spell out a sharp s.
           regexp_replace(upper(replace(city, chr(223), 'ss')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare_city
    FROM listings
)
SELECT src_order, business_id, name,
       regexp_replace(bare_city, '[^\pL\pN\pZ\t-\r\x85]', '', 'g') AS entered_city,
       regexp_replace(upper(state), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS state,
       CASE WHEN NOT isnan(stars) THEN stars END AS stars,
       review_count,
       [regexp_replace(item, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR item IN string_split(coalesce(categories, ''), ',')] AS categories,
       padded_code AS postal_code,
       repeat('0', 5 - length(bare_code)) || bare_code AS voting_code,
       regexp_full_match(padded_code, '[0-9]+') AND padded_code NOT IN ('00000', '99999')
           AND review_count IS NOT NULL AS is_kept
FROM stripped
