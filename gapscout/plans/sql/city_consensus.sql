-- The winning city of each postal code.
SELECT postal_code, city AS city_consensus FROM city_votes WHERE vote_rank = 1
