-- Spellings that chains of small edits join. DuckDB counts edits in bytes, so each character of
-- a pair of names is first replaced by a one-byte stand-in.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT a.city AS a, b.city AS b, list_distinct(string_split(a.city || b.city, '')) AS alphabet
    FROM city_votes AS a JOIN city_votes AS b USING (postal_code)
), links AS (
    SELECT a, b
    FROM pairs
    WHERE levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(a, '')], ''),
                      array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(b, '')], '')) <= 2
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), names AS (
    SELECT city, sum(votes)::BIGINT AS votes FROM city_votes GROUP BY city
)
SELECT own.city, own.votes, first(kin.city ORDER BY kin.votes DESC, kin.city) AS canonical_city, count(*) AS group_size
FROM names AS own JOIN reached ON own.city = a JOIN names AS kin ON kin.city = b
GROUP BY own.city, own.votes
