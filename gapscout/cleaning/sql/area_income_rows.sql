-- The income rows of real areas, with finite figures.
SELECT repeat('0', 5 - length(zipcode::VARCHAR)) || zipcode::VARCHAR AS postal_code, state, agi_stub,
       CASE WHEN isfinite(n1) THEN n1 END AS n1,
       CASE WHEN isfinite(n2) THEN n2 END AS n2,
       CASE WHEN isfinite(mars2) THEN mars2 END AS mars2
FROM income_brackets
WHERE zipcode NOT IN (0, 99999) AND state IS NOT NULL
