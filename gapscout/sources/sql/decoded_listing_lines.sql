-- Every listing line with its verdict and typed fields.
WITH objects AS (
    SELECT line_id,
           map(list(name), list(value)) AS fields,
           bool_and(CASE
               WHEN type = 'NULL' THEN true
               WHEN name = 'stars' THEN regexp_full_match(value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
               WHEN name = 'review_count'
                   THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
               WHEN name IN ('business_id', 'name', 'city', 'state', 'categories', 'postal_code')
                   THEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
               ELSE true END) AS fits
    FROM listing_line_fields
    GROUP BY line_id
)
SELECT line_id, file_name, line_text,
       CASE WHEN try(json_type(line_text)) = 'OBJECT' AND fits IS NOT false THEN 'good'
            WHEN regexp_full_match(line_text, '[\pZ\t-\r\x85]*') THEN 'blank'
            ELSE 'bad' END AS verdict,
       fields['business_id'] AS business_id,
       fields['name'] AS name,
       fields['city'] AS city,
       fields['state'] AS state,
       try_cast(fields['stars'] AS DOUBLE) AS stars,
       try_cast(fields['review_count'] AS BIGINT) AS review_count,
       fields['categories'] AS categories,
       fields['postal_code'] AS postal_code
FROM listing_lines LEFT JOIN objects USING (line_id)
