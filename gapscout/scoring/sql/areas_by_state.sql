-- The candidate areas, with each state as a scope of its own.
SELECT * REPLACE (state AS scope) FROM candidate_areas
