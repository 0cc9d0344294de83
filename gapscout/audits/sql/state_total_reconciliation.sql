-- Each state's stated returns per bracket beside those of its pooled places and areas.
SELECT state, agi_stub,
       sum(counted) FILTER (zipcode = 0) AS stated_returns,
       coalesce(sum(counted) FILTER (zipcode = 99999), 0) AS pooled_returns,
       coalesce(sum(counted) FILTER (zipcode NOT IN (0, 99999)), 0) AS area_returns,
       (area_returns + pooled_returns) / nullif(stated_returns, 0) AS coverage
FROM (SELECT *, CASE WHEN isfinite(n1) THEN n1 ELSE 0 END AS counted FROM income_brackets)
WHERE zipcode IS NOT NULL AND state IS NOT NULL AND agi_stub BETWEEN 1 AND 6
GROUP BY state, agi_stub
