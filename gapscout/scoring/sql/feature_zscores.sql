-- One row per candidate area and feature, with the feature's moments and the z-score.
SELECT *, avg(value) OVER same AS mean, stddev_pop(value) OVER same AS deviation,
       CASE WHEN deviation < 1e-12 THEN 0 ELSE (value - mean) / deviation END AS z
FROM (UNPIVOT (FROM candidate_areas) ON COLUMNS('ratio_|total_individuals') INTO NAME feature VALUE value)
WINDOW same AS (PARTITION BY scope, feature)
