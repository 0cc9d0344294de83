-- Each area's tax returns per income bracket.
SELECT postal_code, state,
       coalesce(avg(n1) FILTER (agi_stub = 1), 0) AS returns_under_25k,
       coalesce(avg(n1) FILTER (agi_stub = 2), 0) AS returns_25k_to_50k,
       coalesce(avg(n1) FILTER (agi_stub = 3), 0) AS returns_50k_to_75k,
       coalesce(avg(n1) FILTER (agi_stub = 4), 0) AS returns_75k_to_100k,
       coalesce(avg(n1) FILTER (agi_stub = 5), 0) AS returns_100k_to_200k,
       coalesce(avg(n1) FILTER (agi_stub = 6), 0) AS returns_over_200k,
       returns_under_25k + returns_25k_to_50k + returns_50k_to_75k
           + returns_75k_to_100k + returns_100k_to_200k + returns_over_200k AS total_returns
FROM area_income_rows
WHERE agi_stub BETWEEN 1 AND 6 AND n1 IS NOT NULL
GROUP BY postal_code, state
