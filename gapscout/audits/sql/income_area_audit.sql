-- The areas whose income rows have a flaw.
WITH counted AS (
    SELECT *, coalesce(agi_stub BETWEEN 1 AND 6, false) AS known,
           count(*) OVER (PARTITION BY postal_code, state, agi_stub) AS copies
    FROM area_income_rows
), flaws AS (
    SELECT postal_code, state,
           (6 - count(DISTINCT agi_stub) FILTER (known))::INTEGER AS missing_brackets,
           (count(DISTINCT agi_stub) FILTER (known AND copies > 1))::INTEGER AS repeated_brackets,
           count(*) FILTER (NOT known) AS stray_rows,
           count(*) FILTER (known AND n1 + n2 + mars2 IS NULL) AS null_figure_rows,
           count(*) FILTER (known AND 0 IN (n1, n2)) AS empty_rows,
           count(*) FILTER (known AND n2 > 0 AND 2 * mars2 > n2) AS excess_rate_rows
    FROM counted
    GROUP BY postal_code, state
)
SELECT flaws.*, total_individuals IS NOT NULL AS has_profile
FROM flaws LEFT JOIN area_profiles USING (postal_code, state)
WHERE missing_brackets + repeated_brackets + stray_rows + null_figure_rows + empty_rows + excess_rate_rows > 0
