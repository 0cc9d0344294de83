-- The top-level fields of the listing lines that are JSON objects; of a repeated name, the last.
SELECT line_id, file_name, field.key AS name, field.type, field.value ->> '$' AS value
FROM listing_lines, json_each(CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END) AS field
QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
