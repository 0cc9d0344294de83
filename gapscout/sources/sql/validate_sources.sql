-- The number and size of the files of both raw sources.
SELECT source, count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes, max(bytes)::BIGINT AS largest_bytes
FROM (
    SELECT 'listings' AS source, sum(strlen(line_text) + 1) AS bytes FROM listing_lines GROUP BY file_name
    UNION ALL
    SELECT 'income', sum(strlen(line_text) + 1) FROM income_lines GROUP BY file_name
)
GROUP BY source
