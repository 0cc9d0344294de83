-- The entered cities that cleaning overwrites. DuckDB counts edits in bytes, so each character
-- of the two names is first replaced by a one-byte stand-in.
WITH corrections AS (
    SELECT postal_code, coalesce(entered_city, '') AS entered, city_consensus AS elected, count(*) AS listing_count
    FROM tidy_listings JOIN city_consensus USING (postal_code)
    WHERE is_kept AND entered <> elected
    GROUP BY ALL
)
SELECT postal_code, entered AS entered_city, elected AS city_consensus, listing_count,
       CASE WHEN entered = '' THEN length(elected) ELSE levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(entered, '')], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(elected, '')], '')
       ) END::INTEGER AS edit_distance
FROM (SELECT *, list_distinct(string_split(entered || elected, '')) AS alphabet FROM corrections)
