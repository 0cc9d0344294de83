-- Each area's bracket shares, marriage rates and population.
WITH rates AS (
    SELECT postal_code, state,
           coalesce(avg(rate) FILTER (agi_stub = 1), 0) AS marriage_ratio_under_25k,
           coalesce(avg(rate) FILTER (agi_stub = 2), 0) AS marriage_ratio_25k_to_50k,
           coalesce(avg(rate) FILTER (agi_stub = 3), 0) AS marriage_ratio_50k_to_75k,
           coalesce(avg(rate) FILTER (agi_stub = 4), 0) AS marriage_ratio_75k_to_100k,
           coalesce(avg(rate) FILTER (agi_stub = 5), 0) AS marriage_ratio_100k_to_200k,
           coalesce(avg(rate) FILTER (agi_stub = 6), 0) AS marriage_ratio_over_200k,
           sum(n2) AS total_individuals
    FROM (SELECT *, 2 * mars2 / nullif(n2, 0) AS rate FROM area_income_rows)
    WHERE agi_stub IS NULL OR agi_stub BETWEEN 1 AND 6
    GROUP BY postal_code, state
    HAVING count(rate) FILTER (agi_stub IS NOT NULL) > 0
)
SELECT postal_code, state,
       returns_under_25k / nullif(total_returns, 0) AS ratio_under_25k,
       returns_25k_to_50k / nullif(total_returns, 0) AS ratio_25k_to_50k,
       returns_50k_to_75k / nullif(total_returns, 0) AS ratio_50k_to_75k,
       returns_75k_to_100k / nullif(total_returns, 0) AS ratio_75k_to_100k,
       returns_100k_to_200k / nullif(total_returns, 0) AS ratio_100k_to_200k,
       returns_over_200k / nullif(total_returns, 0) AS ratio_over_200k,
       rates.* EXCLUDE (postal_code, state)
FROM rates LEFT JOIN bracket_returns USING (postal_code, state)
