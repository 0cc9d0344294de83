-- The winning city of each postal code with its votes and those of the code.
SELECT postal_code, city AS city_consensus, votes, (sum(votes) OVER (PARTITION BY postal_code))::BIGINT AS total_votes
FROM city_votes
QUALIFY vote_rank = 1
