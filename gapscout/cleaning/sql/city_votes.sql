-- The votes for each spelling of a city under each postal code.
SELECT voting_code AS postal_code, entered_city AS city, count(*) AS votes, min(src_order) AS first_src_order,
       count(*) / sum(count(*)) OVER (PARTITION BY voting_code) AS vote_share,
       row_number() OVER (PARTITION BY voting_code ORDER BY count(*) DESC, min(src_order)) AS vote_rank
FROM tidy_listings
WHERE entered_city <> '' AND voting_code NOT IN ('00000', '99999')
GROUP BY voting_code, entered_city
