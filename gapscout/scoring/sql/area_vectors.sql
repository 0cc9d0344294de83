-- Each candidate area's z-scores as one vector.
SELECT scope, postal_code, state, list(z ORDER BY feature) AS z FROM feature_zscores GROUP BY ALL
