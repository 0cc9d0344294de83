-- The typed records of the income lines, each read by the header of its file.
WITH split AS (
    SELECT file_name, line_text,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM income_lines
), headers AS (
    SELECT file_name,
           [replace(lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ' ', '_')
            FOR name IN fields] AS names
    FROM split
    WHERE is_header AND well_quoted
), named AS (
    SELECT file_name,
           nullif(fields[list_position(names, 'zipcode')], '') AS zipcode,
           nullif(fields[list_position(names, 'state')], '') AS state,
           nullif(fields[list_position(names, 'agi_stub')], '') AS agi_stub,
           nullif(fields[list_position(names, 'n1')], '') AS n1,
           nullif(fields[list_position(names, 'n2')], '') AS n2,
           nullif(fields[list_position(names, 'mars2')], '') AS mars2
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND well_quoted AND len(fields) <= len(names)
      AND NOT regexp_full_match(line_text, '[\pZ\t-\r\x85]*')
      AND list_has_all(names, ['zipcode', 'state', 'agi_stub', 'n1', 'n2', 'mars2'])
)
SELECT file_name, try_cast(zipcode AS BIGINT) AS zipcode, state, try_cast(agi_stub AS INTEGER) AS agi_stub,
       try_cast(n1 AS DOUBLE) AS n1, try_cast(n2 AS DOUBLE) AS n2, try_cast(mars2 AS DOUBLE) AS mars2
FROM named
WHERE regexp_full_match(COLUMNS(['zipcode', 'agi_stub']), ' *[-+]?\d+(\.0*)? *') IS NOT false
  AND regexp_full_match(COLUMNS(['n1', 'n2', 'mars2']), ' *[-+]?(\d+\.?\d*|\.\d+) *') IS NOT false
  AND (named.zipcode IS NULL OR try_cast(named.zipcode AS BIGINT) IS NOT NULL)
  AND (named.agi_stub IS NULL OR try_cast(named.agi_stub AS INTEGER) IS NOT NULL)
