-- The mean z-scores of each group's anchors.
SELECT category_group, scope, quantile, list(z ORDER BY feature) AS ideal
FROM (
    SELECT category_group, scope, quantile, feature, avg(z) AS z
    FROM quantile_anchors JOIN feature_zscores USING (scope, postal_code, state)
    GROUP BY ALL
)
GROUP BY ALL
